"""Strict executor-side parsing of JSON documents of any size, preserving number formatting.

Spark stores schemaless JSON as a single variant, which has a size limit, so full responses and export files are
decoded here instead. Numbers are kept as the bytes of their source text, so 9900123.0 retains its '.0'.

Decoded objects use about ten times the memory of their text. ``read_json_lazily`` therefore avoids materializing
long lists in large documents, and decodes their items one at a time on each iteration.
"""

import json
import re
import sys
from collections import deque
from collections.abc import Iterator
from contextlib import suppress

from pyspark import cloudpickle

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches an escaped backslash, surrogate pair or lone surrogate (group 1). UTF-8 cannot encode lone surrogates.
_ESCAPE_PATTERN = re.compile(
    r"(?i)\\\\|\\ud[89ab][0-9a-f]{2}\\ud[c-f][0-9a-f]{2}|(\\ud[89a-f][0-9a-f]{2})"
)
_NUMBER_SENTINEL = "\udc00"
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")
# Eager decoding limits, in characters: for a whole document, and for a list or object within a larger document.
_WHOLE_DOCUMENT = 2**20
_WHOLE_VALUE = 2**14


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


class _Document:
    """Parser for one JSON document that caches the end offsets of large lists and objects once validated."""

    def __init__(self, text: str):
        if "\\ud" in text or "\\uD" in text:
            text = _ESCAPE_PATTERN.sub(
                lambda match: "\N{REPLACEMENT CHARACTER}" if match[1] else match[0],
                text,
            )
        self._text, self._ends = text, {}
        decoder = json.JSONDecoder(
            parse_int=str.encode,
            parse_float=str.encode,
            parse_constant=_reject_constant,
        )
        self._decode = decoder.raw_decode

    def read(self, lazily: bool) -> object:
        start = self._skip(0)
        try:
            value, end = (
                self._value(start) if lazily else self._decode(self._text, start)
            )
        except RecursionError as error:
            raise ValueError("nested too deeply") from error
        if self._skip(end) < len(self._text):
            raise ValueError(f"more than one value, from character {end}")
        return value

    def entries(self, start: int) -> Iterator[tuple[str | None, object]]:
        """Yield (key, value) pairs from the object or list at offset ``start``. Keys are None for list items."""
        closing_bracket = "]" if self._text[start] == "[" else "}"
        key = None
        at = self._skip(start + 1)
        has_more = not self._text.startswith(closing_bracket, at)
        while has_more:
            if closing_bracket == "}":
                key, at = self._decode(self._text, self._find('"', at))
                at = self._find(":", at) + 1
            value, at = self._value(self._skip(at))
            yield key, value
            at = self._skip(at)
            has_more = self._text.startswith(",", at)
            at += has_more
        self._ends[start] = self._find(closing_bracket, at) + 1

    def _value(self, start: int) -> tuple[object, int]:
        if not self._text.startswith(("[", "{"), start):
            return self._decode(self._text, start)
        # Eager decoding fails if the value is too long or malformed; incremental parsing distinguishes the two.
        with suppress(json.JSONDecodeError):
            value, length = self._decode(self._text[start : start + _WHOLE_VALUE])
            return value, start + length
        if self._text[start] == "{":
            return dict(self.entries(start)), self._ends[start]
        if start not in self._ends:
            deque(self.entries(start), maxlen=0)
        return _LazyList(self, start), self._ends[start]

    def _skip(self, at: int) -> int:
        return _WHITESPACE_PATTERN.match(self._text, at).end()

    def _find(self, token: str, at: int) -> int:
        if not self._text.startswith(token, at := self._skip(at)):
            raise ValueError(f"expected {token} at character {at}")
        return at


class _LazyList:
    """A validated JSON list whose items are decoded on iteration."""

    def __init__(self, document: _Document, start: int):
        self._document, self._start = document, start

    def __iter__(self) -> Iterator[object]:
        return (item for _, item in self._document.entries(self._start))

    def __bool__(self) -> bool:
        return any(True for _ in self)


def read_json(text: str) -> object:
    """Parse a JSON document. Raise ``ValueError`` unless the text is exactly one JSON value."""
    return _Document(text).read(lazily=False)


def read_json_lazily(text: str) -> object:
    """Parse as strictly as ``read_json``, but long lists may be lazy iterables. ``is_list`` accepts both types."""
    return _Document(text).read(lazily=len(text) > _WHOLE_DOCUMENT)


def is_list(value: object) -> bool:
    return isinstance(value, (list, _LazyList))


def _to_serializable(value: bytes | _LazyList) -> str | list:
    return (
        f"{_NUMBER_SENTINEL}{value.decode()}{_NUMBER_SENTINEL}"
        if isinstance(value, bytes)
        else list(value)
    )


def write_json(value: object) -> str:
    """Serialize a value returned by ``read_json`` as compact JSON."""
    text = json.dumps(
        value,
        ensure_ascii=False,
        separators=(",", ":"),
        sort_keys=True,
        default=_to_serializable,
    )
    return text.replace(f'"{_NUMBER_SENTINEL}', "").replace(f'{_NUMBER_SENTINEL}"', "")


def as_text(value: object) -> str | None:
    """Return strings and None unchanged, numbers as their source text, and other values as JSON."""
    if value is None or isinstance(value, str):
        return value
    return value.decode() if isinstance(value, bytes) else write_json(value)


def objects_among(items: object) -> Iterator[dict]:
    """Yield the JSON objects in a list, or nothing if ``items`` is not a list."""
    return (
        item for item in (items if is_list(items) else ()) if isinstance(item, dict)
    )
