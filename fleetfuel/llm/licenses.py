"""Rule-based detection of license statements in text.

Each rule is a regular expression over tokenized text and runs only on texts that contain one of its keywords.
Overlapping detections are resolved by priority, and nested detections are dropped: "GNU Lesser General Public
License, version 2.1" is reported once, not as three licenses.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetfuel.llm.license_rules import RULES, SPDX_TAG, TAG, Rule
from fleetfuel.llm.ragged import flatten_bytes
from fleetfuel.llm.texts import NOT_ALPHANUMERIC, annotate, split_words, sanitize_text

_DETECTION_TYPE = "struct<label: string, first_word: long, end_word: long, priority: int, is_base: boolean>"
_OPERAND_WORDS = 16


class Detection(NamedTuple):
    label: str | None
    first_word: int
    end_word: int
    priority: int
    is_base: bool


def resolve_overlaps(
    detections: Iterable[Detection], word_count: int
) -> list[Detection]:
    """Resolve overlaps and return the retained detections in text order. Ties are broken by input order.

    Detections are processed by descending priority, then length. One is dropped if it overlaps an accepted detection
    of higher priority or is already fully covered. Base detections are always kept and never suppress others.
    """
    word_priorities = np.zeros(word_count, np.int16)
    retained = []
    for detection in sorted(
        detections, key=lambda d: (-d.priority, d.first_word - d.end_word)
    ):
        span_priorities = word_priorities[detection.first_word : detection.end_word]
        if not detection.is_base:
            if span_priorities.all() or span_priorities.max() > detection.priority:
                continue
            span_priorities[:] = detection.priority
        if detection.label:
            retained.append(detection)
    return sorted(retained, key=lambda d: (d.first_word, d.end_word, d.label))


class LicenseScanner:
    """Applies license rules to texts. Patterns are compiled lazily on the first keyword match."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords.split():
                rule_ids_by_keyword[keyword].append(rule_id)
        self._keywords = pa.array(list(rule_ids_by_keyword), pa.large_binary())
        self._gated = list(rule_ids_by_keyword.values())
        self._compiled = cache(
            lambda pattern: re.compile(f" (?:{pattern})(?= )".encode())
        )
        spdx_rules = (
            rule
            for rule in rules
            if rule.priority == TAG and rule.pattern.startswith(SPDX_TAG)
        )
        self._tagged = {
            rule.pattern.removeprefix(SPDX_TAG).strip().encode(): rule.label
            for rule in spdx_rules
        }
        identifier_pattern = b"|".join(
            map(re.escape, sorted(self._tagged, key=len, reverse=True))
        )
        self._operand = re.compile(
            b"(?:only )?(?:with (?:[^ ]+ ){1,5}?)?(?:or|and) (%s) " % identifier_pattern
        )

    def detect(
        self, words: Sequence[bytes], rules: Iterable[Rule]
    ) -> Iterator[Detection]:
        """Yield a detection for every rule match in a single tokenized text."""
        normalized_text = b" ".join([b"", *words, b""])
        for rule in rules:
            position = first_word = 0
            for match in self._compiled(rule.pattern).finditer(normalized_text):
                first_word += normalized_text.count(b" ", position, match.start())
                position = match.start()
                yield Detection(
                    rule.label,
                    first_word,
                    first_word + match[0].count(b" "),
                    rule.priority,
                    rule.is_base,
                )

    def _operands(self, words: Sequence[bytes], tag: Detection) -> Iterator[Detection]:
        """Yield the remaining licenses in a compound SPDX expression, such as "MIT OR Apache-2.0"."""
        end = tag.end_word
        while match := self._operand.match(
            b" ".join([*words[end : end + _OPERAND_WORDS], b""])
        ):
            start, end = end, end + match[0].count(b" ")
            yield Detection(self._tagged[match[1]], start, end, TAG, False)

    def _statements(
        self, words: Sequence[bytes], has_plus: np.ndarray, rules: Iterable[Rule]
    ) -> Iterator[Detection]:
        """Yield rule matches and their SPDX operands, treating "+" directly after a version as "or later"."""
        for match in self.detect(words, rules):
            for detection in (
                match,
                *(self._operands(words, match) if match.priority == TAG else ()),
            ):
                or_later_label = f"{detection.label}-or-later"
                is_or_later = (
                    has_plus[detection.end_word - 1]
                    and or_later_label in self._tagged.values()
                )
                yield (
                    detection._replace(label=or_later_label)
                    if is_or_later
                    else detection
                )

    def __call__(self, texts: pa.Array) -> dict:
        words = split_words(texts, NOT_ALPHANUMERIC)
        keyword_ids = (
            pc.index_in(words.vocabulary, self._keywords)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        keyword_positions = np.flatnonzero(keyword_ids >= 0)
        text_ids = np.searchsorted(words.bounds, keyword_positions, "right") - 1
        rule_ids_by_text = defaultdict(set)
        for text_id, keyword_id in set(
            zip(text_ids.tolist(), keyword_ids[keyword_positions].tolist())
        ):
            rule_ids_by_text[text_id].update(self._gated[keyword_id])

        data, text_bounds = flatten_bytes(texts)
        licenses = [[] for _ in range(len(texts))]
        for text_id, rule_ids in rule_ids_by_text.items():
            span = slice(words.bounds[text_id], words.bounds[text_id + 1])
            text_words = words.vocabulary.take(words.codes[span]).to_numpy(
                zero_copy_only=False
            )
            has_plus = data[: text_bounds[text_id + 1]].take(
                words.ends[span], mode="clip"
            ) == ord("+")
            rules = (self._rules[rule_id] for rule_id in sorted(rule_ids))
            licenses[text_id] = resolve_overlaps(
                self._statements(text_words, has_plus, rules), len(text_words)
            )
        return {
            "n_words": np.diff(words.bounds),
            "licenses": licenses,
            "license_score": [
                max((d.priority for d in detections), default=0) / 100
                for detections in licenses
            ],
        }


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``licenses`` and ``license_score``, overwriting existing columns with the same names.

    Text is split on non-alphanumeric ASCII characters and A-Z is lowercased, so line breaks, comment markers and
    punctuation do not affect matching. Each detection has a label, a zero-based, half-open word range, a priority and
    a base phrase flag. The score is the highest priority divided by 100, or 0 if there are no detections.

    Null texts have zero words. Rows are not truncated or deduplicated, and each is scanned independently. Empty input
    returns an empty DataFrame.
    """
    schema = f"n_words long, licenses array<{_DETECTION_TYPE}>, license_score double"
    return annotate(
        docs, [sanitize_text(text_column)], schema, partial(LicenseScanner, rules)
    )
