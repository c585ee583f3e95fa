"""File listings as DataFrames. File names stay in the JVM, and files are opened only when their content is needed."""

import re
from collections.abc import Collection
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    unix_millis,
)

from fleetfuel.filesystem import HadoopPath
from fleetfuel.scaling.ordering import add_row_numbers, add_row_numbers_from_slices
from fleetfuel.scratch import materialize
from fleetfuel.settings import DEFAULTS, Settings


def file_uri(path: Column | str = "_metadata.file_path") -> Column:
    """Return a normalized file URI. Defaults to the source file of the scanned row."""
    return regexp_replace(path, "^([^:/]+):///", "$1:/")


def exact_path(uri: str) -> str:
    """Decode a URI and escape glob characters so Spark's readers match only that file."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def _get_listed_uris(scan: DataFrame) -> DataFrame:
    """Return the ``uri`` of each of a scan's input files, without moving the list out of the JVM."""
    spark = scan.sparkSession
    input_files = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(scan._jdf.inputFiles())
    jvm_dataset = spark._jsparkSession.createDataset(
        input_files, getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(jvm_dataset.toDF(), spark).select(file_uri("value").alias("uri"))


def list_files(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS, pattern: str = "*"
) -> DataFrame:
    """List the files under a path or glob whose names match ``pattern``.

    Each row has ``uri``, ``file_name``, ``length`` and the modification time as ``modified_at`` and epoch ``millis``.
    Only zero-byte files, which Spark lists but does not scan, need individual metadata lookups.
    """
    scan = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    non_empty_files = scan.select(
        file_uri().alias("uri"),
        unix_millis("modificationTime").alias("millis"),
        "length",
    )
    empty_uris = [
        file.uri
        for file in _get_listed_uris(scan)
        .join(non_empty_files, "uri", "left_anti")
        .collect()
    ]
    mtimes = [HadoopPath(spark, unquote(uri)).modified_millis() for uri in empty_uris]
    empty_files = spark.createDataFrame(
        pa.table(
            [empty_uris, mtimes], pa.schema({"uri": pa.string(), "millis": pa.int64()})
        )
    )
    modified_at_utc = expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 MILLISECOND * millis"
    )
    return non_empty_files.union(empty_files.withColumn("length", lit(0))).withColumns(
        {
            "file_name": expr(
                "url_decode(replace(substring_index(uri, '/', -1), '+', '%2B'))"
            ),
            "modified_at": convert_timezone(
                lit("UTC"), lit(settings.time_zone), modified_at_utc
            ),
        }
    )


def assign_file_ids(listing: DataFrame) -> DataFrame:
    """Assign each listed file a sequential ``file_id``, from oldest to newest."""
    numbered_files = add_row_numbers(
        listing.withColumn("listing", lit(0)), ["listing"], ["millis", "uri"], "file_id"
    )
    return materialize(numbered_files.drop("listing"), "listed-files")


def get_large_file_uris(listing: DataFrame) -> list[str]:
    """Return the URIs of listed files large enough for Spark to split (over 4 MiB by default)."""
    sql_conf = listing.sparkSession._jsparkSession.sessionState().conf()
    split_threshold_bytes = min(
        sql_conf.filesOpenCostInBytes(), sql_conf.filesMaxPartitionBytes()
    )
    return [
        file.uri
        for file in listing.filter(col("length") > split_threshold_bytes)
        .select("uri")
        .collect()
    ]


def add_file_contents(
    listing: DataFrame, path: str, except_for: Collection[str] = ()
) -> DataFrame:
    """Add ``content`` to the files listed under a path. URIs in ``except_for`` are not opened."""
    scan = listing.sparkSession.read.format("binaryFile").load(path)
    scan = scan.filter(~file_uri().isin(list(except_for)))
    non_empty_files = scan.select(file_uri().alias("uri"), "content").join(
        listing.filter("length > 0"), "uri"
    )
    return non_empty_files.unionByName(
        listing.filter("length = 0").withColumn("content", lit(b""))
    )


def number_rows_per_file(scan: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers per file. Rows must come directly from a scan and include ``uri`` and ``slice``.

    ``slice`` identifies a file split by its start offset. The rows are materialized, and only counts are shuffled.
    """
    indexed_rows = materialize(
        scan.withColumn("place", monotonically_increasing_id()), "scanned-rows"
    )
    return add_row_numbers_from_slices(indexed_rows, ["uri"], output_col).withColumn(
        output_col, col(output_col).cast("int")
    )


def file_slice_columns() -> list[Column]:
    """Return the file metadata columns required by ``number_rows_per_file``."""
    return [file_uri().alias("uri"), col("_metadata.file_block_start").alias("slice")]
