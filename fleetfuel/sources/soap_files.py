"""Read Shell responses stored as XML files in a filesystem directory.

Files with a known layout are read by Spark's XML source, which streams one sale at a time in the JVM without building a
tree, so there is no file size limit. All other files (corrupt, with extra fields, or with sales in an embedded
document) fall back to the ``soap`` decoder. A layout mismatch is therefore slower but causes no data loss.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    bool_or,
    coalesce,
    col,
    count,
    exists,
    expr,
    flatten,
    lit,
    nvl2,
    size,
    transform,
    when,
    zip_with,
)

from fleetfuel.functions.arrays import (
    find_position,
    string_array_literal,
    nested_string_array_literal,
)
from fleetfuel.functions.text import trim_to_null, trimmed
from fleetfuel.scratch import materialize
from fleetfuel.settings import DEFAULTS, Settings
from fleetfuel.sources.listing import (
    file_uri,
    get_large_file_uris,
    list_files,
    assign_file_ids,
    number_rows_per_file,
    file_slice_columns,
    add_file_contents,
)
from fleetfuel.sources.responses import SHELL_SALES
from fleetfuel.sources.soap import Aliases, resolve_field_aliases, read_soap_sales
from fleetfuel.tables import API_RESPONSES

# Spark's XML source captures elements that are not in the schema in a field with this name.
_WILDCARD_COLUMN = "xs_any"


@dataclass(frozen=True)
class XmlLayout:
    """Response layout for a SOAP ``operation``: a result with a ``list_tag`` of ``row_tag`` elements with ``fields``.

    Namespace prefixes are ignored. A sale may omit or repeat fields; they are returned in layout order.
    """

    operation: str
    list_tag: str
    row_tag: str
    fields: tuple[str, ...]


# Layout of Shell's customer sales response.
SALES_RESPONSE_LAYOUT = XmlLayout(
    "GetCustomerSalesTransaction",
    "List",
    "SALESTRANSACTIONINFO_WITH_RID",
    tuple(
        """TRANSACTION_DATE PLATE_CD FUEL_NAME VOLUME UNIT_PRICE SALES_TOTAL_AMOUNT RETAIL_OUTLET_CODE
        RETAIL_OUTLET_NAME RTL_OTLT_PROVINCE CARD_NO DEPARTMENT_NAME DEPARTMENT_CODE VEHICLE_KM SALES_TYPE RID
        INVOICE_NO NOTE""".split()
    ),
)


def _read_xml_elements(
    spark: SparkSession, path: str, tag: str, schema: str
) -> DataFrame:
    reader = spark.read.options(
        ignoreNamespace=True, excludeAttribute=True, ignoreSurroundingSpaces=False
    )
    return reader.schema(
        f"{schema}, {_WILDCARD_COLUMN} string, _corrupt_record string"
    ).xml(path, tag)


def _read_xml_sales(spark: SparkSession, path: str, layout: XmlLayout) -> DataFrame:
    """Read sales from all files, numbered per file. ``is_odd`` flags sales that do not match the layout."""
    rows = _read_xml_elements(
        spark,
        path,
        layout.row_tag,
        ", ".join(f"`{name}` array<string>" for name in layout.fields),
    )
    field_values = expr(
        f"array({', '.join(f'coalesce(`{name}`, array())' for name in layout.fields)})"
    )
    field_names = zip_with(
        string_array_literal(layout.fields),
        field_values,
        lambda name, values: array_repeat(name, size(values)),
    )
    is_nested = exists(flatten(field_values), lambda value: value.contains("</"))
    sales = rows.select(
        *file_slice_columns(),
        flatten(field_names).alias("field_names"),
        transform(flatten(field_values), trimmed).alias("field_values"),
        (is_nested | coalesce(_WILDCARD_COLUMN, "_corrupt_record").isNotNull()).alias(
            "is_odd"
        ),
    )
    return number_rows_per_file(sales, "sale_no")


def _read_valid_responses(
    spark: SparkSession, path: str, layout: XmlLayout
) -> DataFrame:
    """Read the provider status from each well-formed file whose envelope has only elements defined by the layout."""
    tag_path = [
        "Body",
        f"{layout.operation}Response",
        f"{layout.operation}Result",
        layout.list_tag,
    ]
    extra_fields_by_level = [
        "Fault struct<faultcode string, faultstring string>,",
        "",
        "PROCESSRESULT string, _VALUE string,",
        "",
    ]
    # This schema retains only the last sale, and only one of its fields.
    schema = f"`{layout.row_tag}` struct<`{layout.fields[0]}` string>"
    for tag, extra_fields in zip(reversed(tag_path), reversed(extra_fields_by_level)):
        schema = f"`{tag}` struct<{extra_fields} {schema}, {_WILDCARD_COLUMN} string>"
    levels = [
        reduce(Column.getField, tag_path[1:depth], col("Body"))
        for depth in range(1, len(tag_path) + 1)
    ]
    fault, result = col("Body.Fault"), levels[2]
    unexpected_content = coalesce(
        "_corrupt_record",
        _WILDCARD_COLUMN,
        trim_to_null(result["_VALUE"]),
        *(level[_WILDCARD_COLUMN] for level in levels),
    )
    return (
        _read_xml_elements(spark, path, "Envelope", schema)
        .select(
            file_uri().alias("uri"),
            when(fault.isNotNull(), "fault").alias("failure"),
            trim_to_null(fault["faultcode"]).alias("provider_code"),
            trim_to_null(
                nvl2(fault, fault["faultstring"], result["PROCESSRESULT"])
            ).alias("provider_message"),
            unexpected_content.isNull().alias("is_known"),
        )
        .transform(materialize, "xml-replies")
        .filter("is_known")
    )


def read_soap_files(
    spark: SparkSession,
    path: str,
    layout: XmlLayout = SALES_RESPONSE_LAYOUT,
    aliases: Aliases = (),
    feed: str = SHELL_SALES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Read the files under ``path`` into the same rows as ``read_soap_sales``, plus ``file_name``.

    Each file is treated as a ``feed`` response fetched at the file's modification time. IDs are assigned oldest first.
    """
    responses = assign_file_ids(list_files(spark, path, settings)).withColumns(
        {
            "response_id": col("file_id"),
            "feed": lit(feed),
            "fetched_at": col("modified_at"),
            **dict.fromkeys(
                ("window_start", "window_end"), lit(None).cast("timestamp_ntz")
            ),
            "http_status": lit(200),
        }
    )
    sales = _read_xml_sales(spark, path, layout)
    file_stats = sales.groupBy("uri").agg(
        count("*").alias("sale_count"), bool_or("is_odd").alias("has_odd_sale")
    )
    conforming = _read_valid_responses(spark, path, layout).join(
        file_stats, "uri", "left"
    )
    conforming = conforming.filter(
        "sale_count IS NULL OR (failure IS NULL AND NOT has_odd_sale)"
    ).fillna(0, "sale_count")
    conforming = materialize(responses.join(conforming, "uri"), "known-responses")

    def find_field_position(variants: Column) -> Column:
        return find_position(
            col("field_names"), lambda name: array_contains(variants, name)
        )

    positions = transform(
        nested_string_array_literal(
            map(sorted, resolve_field_aliases(layout.fields, aliases))
        ),
        find_field_position,
    )
    without_sales = conforming.filter("sale_count = 0").withColumns(
        {"sale_no": lit(0), "failed_body": lit(None)}
    )
    native_rows = conforming.join(sales, "uri").withColumn("positions", positions)
    native_rows = native_rows.unionByName(without_sales, allowMissingColumns=True)

    nonconforming = materialize(
        responses.join(conforming, "uri", "left_anti"), "other-responses"
    )
    nonconforming = add_file_contents(
        nonconforming, path, except_for=get_large_file_uris(conforming)
    )
    fallback_responses = nonconforming.withColumnRenamed("content", "body").select(
        *API_RESPONSES.columns, "file_name"
    )
    fallback_rows = read_soap_sales(fallback_responses, [feed], aliases)
    return fallback_rows.union(native_rows.select(fallback_rows.columns))
