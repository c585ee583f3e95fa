"""Deduplicate and decode raw provider responses, stored as one row per HTTP response with a text body."""

import sys
from collections.abc import Callable, Collection, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from fleetfuel.scaling.placement import repartition_if_few_files
from fleetfuel.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHELL_SALES = "shell_sales"
SHELL_ONLINE = "shell_online"
PETROL = "petrol"
TURPAK = "turpak"

# Maps each loaded feed to the source name its events are stored under.
FEED_SOURCES = {SHELL_SALES: "shell_excel", PETROL: "petrol", TURPAK: "turpak"}
LOADED_FEEDS = tuple(FEED_SOURCES)
XML_FEEDS = (SHELL_SALES, SHELL_ONLINE)
JSON_FEEDS = (PETROL, TURPAK)

_MAX_SALES_PER_BATCH = 4096
_MAX_BYTES_PER_BATCH = 8 * 2**20
_DECODE_STATUS_SCHEMA = pa.schema(
    {
        "sale_no": "int32",
        "failure": "string",
        "failed_body": "binary",
        "sale_count": "int64",
    }
)

# (feed, body) -> (response-level fields, sale count, iterator of sale rows)
BodyParser = Callable[[str, bytes], tuple[dict, int, Iterator[tuple]]]


def deduplicate_responses(responses: DataFrame, feeds: Collection[str]) -> DataFrame:
    """Return the responses for the given feeds, deduplicated by ``response_id``.

    Duplicate IDs are computed from the ID column alone and materialized, so Spark knows the set is small and
    broadcasts it. Deduplication then shuffles only the bodies of duplicated responses.
    """
    feed_responses = responses.where(col("feed").isin(*feeds))
    duplicate_ids = materialize(
        feed_responses.groupBy("response_id").count().where("count > 1"),
        "repeated-responses",
    )
    unique, duplicates = (
        feed_responses.join(duplicate_ids, "response_id", how)
        for how in ("left_anti", "left_semi")
    )
    return repartition_if_few_files(
        unique.unionByName(duplicates.dropDuplicates(["response_id"])), "response_id"
    )


def _decode_sale_batches(
    open_body: BodyParser,
    of_response: pa.Schema,
    of_sale: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct(
        [("response", pa.int32()), *_DECODE_STATUS_SCHEMA, *of_response, *of_sale]
    )
    placeholder_sales = [(None,) * len(of_sale)]

    def to_record_batch(responses: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        response_indices, *decoded_columns = pa.array(rows, row_type).flatten()
        metadata = responses.drop_columns("body").take(response_indices)
        return pa.record_batch(
            [*metadata.columns, *decoded_columns],
            [*metadata.schema.names, *row_type.names[1:]],
        )

    for batch in batches:
        rows, estimated_bytes = [], 0
        response_rows = zip(
            batch["feed"].to_pylist(), batch["http_status"].to_pylist(), batch["body"]
        )
        for response_index, (feed, status, body) in enumerate(response_rows):
            body = body.as_py()
            response_fields, sale_count, sales = open_body(feed, body or b"")
            failure = (
                "http_error"
                if status is None or status >= 400
                else response_fields.get("failure")
            )
            sale_count = 0 if failure else sale_count
            response_values = (
                failure,
                body if failure else None,
                sale_count,
                *map(response_fields.get, of_response.names),
            )
            for sale_no, sale in (
                enumerate(sales, 1) if sale_count else enumerate(placeholder_sales)
            ):
                rows.append((response_index, sale_no, *response_values, *sale))
                estimated_bytes += len(body or b"") // max(sale_count, 1)
                if (
                    len(rows) >= _MAX_SALES_PER_BATCH
                    or estimated_bytes >= _MAX_BYTES_PER_BATCH
                ):
                    yield to_record_batch(batch, rows)
                    rows, estimated_bytes = [], 0
        yield to_record_batch(batch, rows)


def decode_sales(
    responses: DataFrame,
    feeds: Collection[str],
    open_body: BodyParser,
    of_response: str,
    of_sale: str,
) -> DataFrame:
    """Decode the feeds' responses into one row per sale (``sale_no`` of ``sale_count``), in bounded Arrow batches.

    A response with no sales produces one row numbered 0, with ``failure`` and ``failed_body`` set if it failed. A
    failed HTTP call is marked 'http_error', but its body is still parsed for the provider's message. The output also
    has every input column except ``body``, plus the fields of the ``of_response`` and ``of_sale`` DDL schemas.
    """
    feed_responses = responses.where(col("feed").isin(*feeds)).withColumn(
        "body", col("body").cast("binary")
    )
    schemas = [
        to_arrow_schema(StructType.fromDDL(schema)) for schema in (of_response, of_sale)
    ]
    decoded_fields = (
        field
        for schema in (_DECODE_STATUS_SCHEMA, *schemas)
        for field in from_arrow_schema(schema)
    )
    decode = partial(_decode_sale_batches, open_body, *schemas)
    return feed_responses.mapInArrow(
        decode, StructType([*feed_responses.drop("body").schema, *decoded_fields])
    )
