"""Parse Shell XML responses with arbitrary layouts.

Responses vary in namespace prefix, case, nesting depth and field names, and may embed a second document as text, so a
small Arrow function extracts each sale's fields. Large responses are never loaded as a full tree: they are streamed
once to detect failures and collect field names, then again to emit rows. Files with a known layout can be parsed
without Python; see ``soap_files``.
"""

import sys
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from itertools import chain
from xml.etree import ElementTree

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from fleetfuel.sources.responses import XML_FEEDS, decode_sales

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Uppercase tag names of the elements that represent a single sale.
SALE_TAGS = (
    "SALESTRANSACTIONINFO",
    "SALESTRANSACTIONINFO_WITH_RID",
    "SHELL2CUSTRESPONSEOFONLINETRN",
)

# Candidate field names for each output column, in priority order.
Aliases = Sequence[Sequence[str]]
# Elements in document order with their text populated. Sales and faults also include their full subtree.
ElementBatch = list[ElementTree.Element]

# Maximum document length to parse as a single tree, and the chunk size for streaming longer ones, in characters.
_WHOLE_DOCUMENT = 2**20
_STEP = 2**16


def _text(element: ElementTree.Element) -> str:
    return element.text.strip() if element.text else ""


def _name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _is_sale_tag(name: str) -> bool:
    return name.upper() in SALE_TAGS


def _filter_elements(
    run: ElementBatch, tags: Collection[str], predicate: Callable[[str], bool]
) -> ElementBatch:
    """Return the elements whose tag is in ``tags`` and whose local name satisfies ``predicate``."""
    matching_tags = {tag for tag in tags if predicate(_name(tag))}
    return (
        [element for element in run if element.tag in matching_tags]
        if matching_tags
        else []
    )


def _iter_parser_events(
    document: str,
) -> Iterator[Iterator[tuple[str, ElementTree.Element]]]:
    parser = ElementTree.XMLPullParser(["start", "end"])
    for start in range(0, len(document), _STEP):
        parser.feed(document[start : start + _STEP])
        yield parser.read_events()
    parser.close()
    yield parser.read_events()


def _stream_element_batches(document: str) -> Iterator[ElementBatch]:
    """Yield all elements, one batch per chunk, removing completed elements from the tree."""
    ancestors = []
    awaiting_text = []
    subtree_root = None
    for events in _iter_parser_events(document):
        batch = []
        for event, element in events:
            if subtree_root is not None and element is not subtree_root:
                continue
            batch += awaiting_text if subtree_root is None else subtree_root.iter()
            awaiting_text, subtree_root = [], None
            if event == "end":
                ancestors.pop()
                if ancestors:
                    ancestors[-1].remove(element)
                continue
            ancestors.append(element)
            if (name := _name(element.tag)) == "Fault" or _is_sale_tag(name):
                subtree_root = element
            else:
                awaiting_text = [element]
        yield batch


@dataclass
class _ParsedDocument:
    """Summary of a parsed XML document, with support for iterating over its sales."""

    runs: Callable[[], Iterable[ElementBatch]]
    fault: dict[str, str | None] | None = None
    first_result: str | None = None
    process_result: str | None = None
    sale_count: int = 0
    tags: set[str] = field(default_factory=set)
    field_tags: set[str] = field(default_factory=set)

    def note(self, run: ElementBatch) -> None:
        self.tags |= (tags := {element.tag for element in run})
        if self.fault is None and (
            faults := _filter_elements(run, tags, lambda name: name == "Fault")
        ):
            self.fault = {
                _name(child.tag): _text(child) or None for child in reversed(faults[0])
            }
        for result in _filter_elements(
            run, tags, lambda name: name.upper().endswith("RESULT")
        ):
            if self.first_result is None:
                self.first_result = _text(result)
            if _name(result.tag).upper() == "PROCESSRESULT":
                self.process_result = _text(result)
        sales = _filter_elements(run, tags, _is_sale_tag)
        self.sale_count += len(sales)
        self.field_tags |= {child.tag for sale in sales for child in sale}

    def sales(self) -> Iterator[ElementTree.Element]:
        return chain.from_iterable(
            _filter_elements(batch, self.tags, _is_sale_tag) for batch in self.runs()
        )


def _parse_document(document: str) -> _ParsedDocument:
    if len(document) > _WHOLE_DOCUMENT:
        parsed = _ParsedDocument(partial(_stream_element_batches, document))
    else:
        parsed = _ParsedDocument(
            partial(iter, [list(ElementTree.fromstring(document).iter())])
        )
    for batch in parsed.runs():
        parsed.note(batch)
    return parsed


def _decode(
    document: str,
) -> tuple[str | None, str | None, str | None, _ParsedDocument]:
    """Unwrap nested documents until one has sales or no embedded XML. Return (failure, code, message, parsed)."""
    process_result = None
    while True:
        try:
            parsed = _parse_document(document)
        except (ElementTree.ParseError, ValueError):
            return "bad_xml", None, process_result, _ParsedDocument(tuple)
        if parsed.fault is not None:
            return (
                "fault",
                parsed.fault.get("faultcode"),
                parsed.fault.get("faultstring"),
                _ParsedDocument(tuple),
            )
        process_result = process_result or parsed.process_result or None
        document = parsed.first_result or ""
        if parsed.sale_count or not document.startswith("<"):
            return None, None, process_result, parsed


def _normalize_field_name(name: str) -> str:
    return "".join(filter(str.isalnum, name.upper()))


def resolve_field_aliases(
    field_names: Iterable[str], aliases: Aliases
) -> list[set[str]]:
    """For each column, return the field names for its first matching alias, ignoring case and non-alphanumerics."""
    name_variants = {}
    for name in field_names:
        name_variants.setdefault(_normalize_field_name(name), set()).add(name)
    return [
        next(
            filter(
                None, map(name_variants.get, map(_normalize_field_name, candidates))
            ),
            set(),
        )
        for candidates in aliases
    ]


def _open(aliases: Aliases, _feed: str, body: bytes) -> tuple:
    *response_values, parsed = _decode(body.decode(errors="replace"))
    names_by_tag = {tag: _name(tag) for tag in parsed.field_tags}
    resolved_aliases = resolve_field_aliases(names_by_tag.values(), aliases)

    @cache
    def find_field_positions(*names: str) -> list[int]:
        return [
            min(
                (names.index(name) + 1 for name in variants if name in names), default=0
            )
            for variants in resolved_aliases
        ]

    def read_sale(sale: ElementTree.Element) -> tuple:
        field_names = [names_by_tag[child.tag] for child in sale]
        return field_names, list(map(_text, sale)), find_field_positions(*field_names)

    response_fields = dict(
        zip(("failure", "provider_code", "provider_message"), response_values)
    )
    return response_fields, parsed.sale_count, map(read_sale, parsed.sales())


def read_soap_sales(
    responses: DataFrame, feeds: Collection[str] = XML_FEEDS, aliases: Aliases = ()
) -> DataFrame:
    """Parse SOAP responses into ``decode_sales`` rows with ``field_names`` and ``field_values``.

    The parser reports failures as 'bad_xml' or 'fault'. ``provider_code`` and ``provider_message`` come from the SOAP
    fault. If there is no fault, the message is the process result.
    Each list in ``aliases`` resolves to its first name found in any sale of the response. ``positions`` holds the
    1-based position of that field in the current sale, or 0 if it is missing.
    """
    sale_schema = (
        "field_names array<string>, field_values array<string>, positions array<int>"
    )
    response_schema = "provider_code string, provider_message string"
    return decode_sales(
        responses, feeds, partial(_open, aliases), response_schema, sale_schema
    )


def extract_soap_sale_rows(decoded: DataFrame) -> DataFrame:
    """Return only the sale rows, numbered in document order, with parallel arrays of field names and values."""
    process_result = "coalesce(provider_message, '') AS process_result"
    sales = decoded.filter("sale_no > 0")
    return sales.selectExpr(
        "response_id", "sale_no", "feed", process_result, "field_names", "field_values"
    )
