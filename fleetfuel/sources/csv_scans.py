"""Read large CSV files from the filesystem with Spark's CSV source, using one scan per layout and many tasks per file.

Encoding detection needs the whole file, so a parallel profiling pass over its lines runs first. It also checks
that every line is a complete, correctly quoted record. Files that fail this check, or that Spark would not split, are
parsed from their in-row content instead (see ``delimited``), with the same result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_set,
    decode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    struct,
    transform,
    when,
)

from fleetfuel.functions.text import or_empty
from fleetfuel.scratch import materialize
from fleetfuel.sources.delimited import (
    DELIMITERS,
    CSV_QUOTE_OPTIONS,
    as_cp1254,
    parse_csv_cells,
    detect_delimiter,
    detect_encoding,
    count_fields,
)
from fleetfuel.sources.listing import (
    exact_path,
    get_large_file_uris,
    number_rows_per_file,
    file_slice_columns,
)

CSV_SCAN_SCHEMA = "struct<uri:string,encoding:string,delimiter:string,width:int,records:bigint,checksum:bigint>"

# Limits on the scan's schema (one column per header field) and parser buffer (fields in the longest line).
_MAX_COLUMNS = 512
_MAX_FIELDS = 20_000


def _is_scannable_line(delimiter: str) -> Column:
    """Check whether Spark's CSV source reads a line with this delimiter as a single, unaltered record."""
    line = col("line")
    field_pattern = rf'(?:"(?:[^"]++|"")*+"|[^"{delimiter}][^{delimiter}]*+)?+'
    is_well_quoted = ~line.contains('"') | line.rlike(
        rf"^{field_pattern}(?:[{delimiter}]{field_pattern})*+\z"
    )
    within_limit = (octet_length(line) < _MAX_FIELDS) | (
        count_fields(line, lit(delimiter)) < _MAX_FIELDS
    )
    return (
        is_well_quoted
        & within_limit
        & line.rlike(r"[^\x00-\x20]")
        & ~line.contains("\r")
        & ~line.contains("\0")
    )


def _profile_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the ``uri``, ``scan`` metadata and UTF-8 header line (``content``) of each scannable file."""
    lines = (
        spark.read.text(paths, lineSep="\n")
        .select(
            *file_slice_columns(),
            monotonically_increasing_id().alias("place"),
            col("value").cast("binary"),
        )
        .withColumn(
            "bytes",
            expr("substring(value, 1, length(value) - int(endswith(value, X'0D')))"),
        )
        .withColumn("line", decode("bytes", "ISO-8859-1"))
        .filter("length(bytes) > 0")
    )
    profiles = lines.groupBy("uri").agg(
        min_by("bytes", struct("slice", "place")).alias("header"),
        collect_set(detect_encoding(col("bytes"))).alias("encodings"),
        array(
            *(when(bool_and(_is_scannable_line(sep)), sep) for sep in DELIMITERS)
        ).alias("regular_with"),
        expr("count(*) - 1 AS records"),
        expr("sum(crc32(bytes)) AS checksum"),
    )
    encoding = col("encoding")
    latin1_header = decode("header", "ISO-8859-1")
    header = when(encoding == "latin-1", latin1_header).when(
        encoding == "cp1254", as_cp1254(latin1_header)
    )
    return (
        profiles.withColumn(
            "encoding",
            expr("array_intersect(array('latin-1', 'cp1254', 'utf-8'), encodings)[0]"),
        )
        .withColumn("header", header.otherwise(col("header").cast("string")))
        .withColumn("delimiter", detect_delimiter(col("header")))
        .withColumn("width", count_fields(col("header"), col("delimiter")))
        .filter(
            f"array_contains(regular_with, delimiter) AND records > 0 AND width <= {_MAX_COLUMNS}"
        )
        .selectExpr(
            "uri",
            "binary(header) AS content",
            "(uri, encoding, delimiter, width, records, checksum) AS scan",
        )
    )


def find_large_csv_files(files: DataFrame) -> DataFrame | None:
    """Return the large, scannable CSV files with their header and ``scan`` metadata, or None if no file is large."""
    paths = list(map(exact_path, get_large_file_uris(files)))
    return (
        materialize(
            files.join(_profile_files(files.sparkSession, paths), "uri"), "csv-layouts"
        )
        if paths
        else None
    )


def _scan(spark: SparkSession, layout: Row) -> DataFrame:
    """Read all lines of the files sharing a layout. Ragged rows are not padded or truncated to the header width."""
    columns = [f"field_{index}" for index in range(layout.width)]
    df = spark.read.options(
        **CSV_QUOTE_OPTIONS, columnNameOfCorruptRecord="ragged", maxColumns=_MAX_FIELDS
    ).csv(
        list(map(exact_path, layout.uris)),
        ", ".join(f"{name} string" for name in (*columns, "ragged")),
        layout.delimiter,
        "UTF-8" if layout.encoding == "utf-8" else "ISO-8859-1",
    )
    cells = coalesce(
        parse_csv_cells(col("ragged"), lit(layout.delimiter)),
        array(*map(or_empty, columns)),
    )
    cells = transform(cells, as_cp1254) if layout.encoding == "cp1254" else cells
    return df.select(*file_slice_columns(), cells.alias("cells"))


def scan_records(files: DataFrame) -> DataFrame | None:
    """Return ``uri``, ``row_no`` and ``cells`` per record of files with ``scan`` metadata, or None if no file has it."""
    layouts = (
        files.select("scan.*")
        .groupBy("encoding", "delimiter", "width")
        .agg(collect_set("uri").alias("uris"))
    )
    scans = [_scan(files.sparkSession, layout) for layout in layouts.collect()]
    return (
        number_rows_per_file(reduce(DataFrame.union, scans), "row_no").filter(
            "row_no > 1"
        )
        if scans
        else None
    )
