"""Parse the sales in landed provider responses into a common schema."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    expr,
    lit,
    struct,
    to_json,
    transform,
    when,
)

from fleetfuel.functions.arrays import element_at_position
from fleetfuel.functions.identifiers import has_plate
from fleetfuel.functions.numbers import LITERS_TYPE, feed_number
from fleetfuel.functions.reuse import ColumnSteps, built_once, derive_columns
from fleetfuel.functions.times import parse_time
from fleetfuel.operators.events import (
    PETROL_API_LAYOUT,
    PETROL_FLAT_LAYOUT,
    SALE_FIELDS,
    SHELL_LAYOUT,
    TURPAK_LAYOUT,
    ProviderLayout,
    to_events,
)
from fleetfuel.scaling.placement import filter_without_pushdown
from fleetfuel.sources.field_names import (
    PETROL_API,
    PETROL_FLAT,
    PETROL_INVOICE_TOTAL,
    SHELL_XML,
    TURPAK_API,
    TURPAK_OPTIONAL,
    TURPAK_RAW,
)
from fleetfuel.sources.payloads import read_json_sales
from fleetfuel.sources.responses import (
    LOADED_FEEDS,
    PETROL,
    TURPAK,
    XML_FEEDS,
    deduplicate_responses,
)
from fleetfuel.sources.soap import read_soap_sales

# Maps each column to the provider's field name, or to several names in priority order.
FieldAliases = Mapping[str, str | tuple[str, ...]]

SHELL_ALIASES = [SHELL_XML.get(column, ()) for column in SALE_FIELDS]


def _alias_text_fields(columns: Iterable[str]) -> list[str]:
    return [f"texts[{index}] AS {column}" for index, column in enumerate(columns)]


def _to_sale_schema(sales: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Project decoded rows with ``layout``, ``sale_text`` and ``texts`` (``SALE_FIELDS`` values) to the common schema.

    The first row of each response also gets a ``poll`` struct with the request window and the provider's status.
    """
    metadata_columns = (
        "response_id",
        "feed",
        "fetched_at",
        "failure",
        "sale_no",
        "layout",
    )
    poll = "if(sale_no > 1, NULL, (window_start, window_end, http_status, provider_code, provider_message)) AS poll"
    raw_text = (
        "coalesce(string(failed_body), if(sale_no > 0, sale_text, NULL)) AS raw_text"
    )
    return sales.selectExpr(
        *metadata_columns,
        *passthrough_columns,
        poll,
        raw_text,
        *_alias_text_fields(SALE_FIELDS),
    )


def _resolve_aliases(
    columns: Iterable[str], field_aliases: FieldAliases
) -> list[tuple[str, ...]]:
    """Return each column's candidate JSON field names in priority order."""
    column_aliases = (field_aliases.get(column, ()) for column in columns)
    return [
        (aliases,) if isinstance(aliases, str) else aliases
        for aliases in column_aliases
    ]


@built_once
def _shell_parse_steps() -> ColumnSteps:
    texts = transform(
        "positions", lambda position: element_at_position(col("field_values"), position)
    )
    sale_text = to_json(struct("field_names", "field_values"))
    return [{"layout": lit(SHELL_LAYOUT.name), "sale_text": sale_text, "texts": texts}]


def shell_sales(decoded: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse Shell sales from XML decoded with ``SHELL_ALIASES``, retaining ``passthrough_columns``."""
    return _to_sale_schema(
        derive_columns(decoded, _shell_parse_steps()), *passthrough_columns
    )


@built_once
def _petrol_parse_steps(by_response: bool) -> ColumnSteps:
    """Build the steps that detect the Petrol layout and select its field values.

    Expects ``texts`` to hold ``SALE_FIELDS`` in the flat layout, then in the API layout, then the invoice total.
    """

    def has_field(name: str) -> Column:
        return array_contains("names_used", name)

    def has_valid_sale(texts_column: str) -> Column:
        plate, liters, event_dt = (
            col(texts_column)[SALE_FIELDS.index(name)]
            for name in ("plate", "liters", "event_dt")
        )
        is_valid = when(
            has_plate(plate),
            (feed_number(liters, LITERS_TYPE) > 0) & parse_time(event_dt).isNotNull(),
        )
        return (
            bool_or(is_valid).over(Window.partitionBy("response_id"))
            if by_response
            else is_valid
        ).eqNullSafe(True)

    num_fields = len(SALE_FIELDS)
    amount_index = SALE_FIELDS.index("amount_try")
    flat_texts = [col("texts")[index] for index in range(num_fields)]
    invoice_total = col("texts")[2 * num_fields]
    flat_texts[amount_index] = when(
        has_field(PETROL_FLAT["amount_try"]), flat_texts[amount_index]
    ).otherwise(invoice_total)
    candidate_columns = {
        "flat_texts": array(*flat_texts),
        "api_texts": F.slice("texts", num_fields + 1, num_fields),
    }
    is_flat = has_valid_sale("flat_texts") | (
        has_field(PETROL_FLAT["plate"]) & ~has_valid_sale("api_texts")
    )
    output_columns = {
        "layout": when(col("flat"), PETROL_FLAT_LAYOUT.name).otherwise(
            PETROL_API_LAYOUT.name
        ),
        "sale_text": col("sale_json"),
        "texts": expr("if(flat, flat_texts, api_texts)"),
    }
    return [candidate_columns, {"flat": is_flat}, output_columns]


def parse_petrol_sales(responses: DataFrame, keep_json: bool = False) -> DataFrame:
    """Parse Petrol sales with the flat layout if it yields a valid event in the response, otherwise the API layout.

    If neither does, the presence of the flat plate field determines the layout, so reject reasons stay accurate.
    A response's sales come from one input row, so they fit in one window partition. Streaming does not support such
    windows, so the layout is detected per sale, which matters if a response mixes both layouts.
    """
    probe_fields = [PETROL_FLAT["plate"], PETROL_FLAT["amount_try"]]
    aliases = [
        *_resolve_aliases(SALE_FIELDS, PETROL_FLAT),
        *_resolve_aliases(SALE_FIELDS, PETROL_API),
        (PETROL_INVOICE_TOTAL,),
    ]
    decoded = read_json_sales(responses, [PETROL], keep_json, probe_fields, aliases)
    return _to_sale_schema(
        derive_columns(decoded, _petrol_parse_steps(not responses.isStreaming))
    )


@built_once
def _turpak_parse_steps() -> ColumnSteps:
    return [{"layout": lit(TURPAK_LAYOUT.name), "sale_text": col("sale_json")}]


def turpak_sales(responses: DataFrame, keep_json: bool = False) -> DataFrame:
    """Parse Turpak (in-house pump) sales, omitting monetary values."""
    decoded = read_json_sales(
        responses,
        [TURPAK],
        keep_json,
        aliases=_resolve_aliases(SALE_FIELDS, TURPAK_API),
    )
    return _to_sale_schema(derive_columns(decoded, _turpak_parse_steps()))


def extract_raw_pump_sales(responses: DataFrame) -> DataFrame:
    """Extract raw pump sales from Turpak responses for the archive. Each field uses its first populated alias."""
    field_aliases = TURPAK_RAW | TURPAK_OPTIONAL
    return (
        read_json_sales(
            deduplicate_responses(responses, [TURPAK]),
            aliases=_resolve_aliases(field_aliases, field_aliases),
        )
        .filter("sale_no > 0")
        .selectExpr(
            "response_id",
            "sale_no",
            "date(window_start) AS load_date",
            *_alias_text_fields(field_aliases),
        )
    )


def sales_to_events(sales: DataFrame, layouts: Sequence[ProviderLayout]) -> DataFrame:
    """Convert sales in the common schema to events. Rows without a sale are marked 'failed_response' or 'no_sales'."""
    reason = """CASE WHEN failure IS NOT NULL THEN 'failed_response'
                     WHEN sale_no = 0 THEN 'no_sales' ELSE reject_reason END"""
    return to_events(sales, layouts).withColumn("reject_reason", expr(reason))


def parse_feed_events(
    responses: DataFrame, feeds: Collection[str] = LOADED_FEEDS, raw_text: bool = False
) -> DataFrame:
    """Parse the feeds into one event per sale with its ``reject_reason``, plus a placeholder per response without sales.

    Placeholder rows have ``sale_no`` 0. Responses are deduplicated, except when streaming. If ``raw_text`` is true,
    each row includes a ``raw_text`` column with the original sale payload or the failed response body.
    """
    input_responses = (
        responses if responses.isStreaming else deduplicate_responses(responses, feeds)
    )
    sales_dfs, layouts = [], []
    if xml_feeds := [feed for feed in feeds if feed in XML_FEEDS]:
        sales_dfs.append(
            shell_sales(read_soap_sales(input_responses, xml_feeds, SHELL_ALIASES))
        )
        layouts.append(SHELL_LAYOUT)
    if PETROL in feeds:
        sales_dfs.append(parse_petrol_sales(input_responses, raw_text))
        layouts += [PETROL_FLAT_LAYOUT, PETROL_API_LAYOUT]
    if TURPAK in feeds:
        sales_dfs.append(turpak_sales(input_responses, raw_text))
        layouts.append(TURPAK_LAYOUT)
    if not sales_dfs:
        raise ValueError(f"no known feed among {list(feeds)}")
    events = sales_to_events(reduce(DataFrame.unionByName, sales_dfs), layouts)
    return events if raw_text else events.drop("raw_text")


def rejected(events: DataFrame) -> DataFrame:
    """Return the failed responses and invalid sales from ``parse_feed_events``, with their ``reason`` and raw text."""
    return filter_without_pushdown(
        events, "reject_reason != 'no_sales'"
    ).withColumnRenamed("reject_reason", "reason")
