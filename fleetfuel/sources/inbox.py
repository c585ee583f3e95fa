"""Ingest files from inbox folders as one row per file with its binary content.

Each file is parsed within its own row, so its header is available before its records are exploded and no step has
to regroup rows by file. CSV fields are parsed only after the explode. Large CSV files on the filesystem are the
exception: their rows hold the header and ``scan`` metadata for reading the remaining records in parallel.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    get,
    lit,
    posexplode_outer,
    sha2,
    size,
    transform,
    when,
)

from fleetfuel.filesystem import HadoopPath
from fleetfuel.functions.arrays import find_first
from fleetfuel.functions.reuse import ColumnSteps, built_once, derive_columns
from fleetfuel.scaling.placement import (
    explode_without_recompute,
    repartition_if_few_files,
)
from fleetfuel.scratch import materialize
from fleetfuel.settings import DEFAULTS, Settings
from fleetfuel.sources import delimited
from fleetfuel.sources.csv_scans import (
    CSV_SCAN_SCHEMA,
    find_large_csv_files,
    scan_records,
)
from fleetfuel.sources.json_records import parse_json_rows
from fleetfuel.sources.listing import (
    exact_path,
    list_files,
    assign_file_ids,
    add_file_contents,
)
from fleetfuel.sources.workbooks import parse_workbook_sheets
from fleetfuel.tables import INBOX_FILES

SHELL_EXPORT = "shell_export"
SHELL_UPLOAD = "shell_upload"
PETROL_EXPORT = "petrol_export"
LIMITS = "limits"
ROSTER = "roster"

# Supported file extensions per folder.
FOLDER_FORMATS = {
    SHELL_EXPORT: ("xlsx",),
    SHELL_UPLOAD: ("csv", "xlsx"),
    PETROL_EXPORT: ("csv", "json", "xlsx"),
    LIMITS: ("csv",),
    ROSTER: ("xlsx",),
}
SHELL_EXPORT_SHEET = "items"
# Candidates for a provider's latest export: glob patterns for the filesystem and a predicate for inbox rows.
EXPORT_PATTERNS = {SHELL_EXPORT: "*.xlsx", PETROL_EXPORT: "*"}
IS_EXPORT = f"folder = '{PETROL_EXPORT}' OR (folder = '{SHELL_EXPORT}' AND endswith(file_name, '.xlsx'))"


def _load_inbox_contents(listing: DataFrame, path: str, folder: str) -> DataFrame:
    """Add ``content`` to a file listing. For files read with Spark's CSV source, load only the header."""
    listing = listing.withColumn("folder", lit(folder))
    large_files = find_large_csv_files(
        listing.filter(has_extension("csv") & lit("csv" in FOLDER_FORMATS[folder]))
    )
    if large_files is None:
        return add_file_contents(listing, path).selectExpr(
            *INBOX_FILES.columns, f"CAST(NULL AS {CSV_SCAN_SCHEMA}) AS scan"
        )
    if folder != SHELL_UPLOAD:
        large_files = large_files.filter(
            "scan.encoding = 'utf-8' AND scan.delimiter = ','"
        )
    inline_files = add_file_contents(
        listing,
        path,
        except_for=[file.uri for file in large_files.select("uri").collect()],
    )
    return large_files.unionByName(inline_files, allowMissingColumns=True).select(
        *INBOX_FILES.columns, "scan"
    )


def land_files(
    spark: SparkSession, path: str, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load a file, directory or glob as inbox rows for ``folder``, assigning file IDs from oldest to newest."""
    return _load_inbox_contents(
        assign_file_ids(list_files(spark, path, settings)), path, folder
    )


def land_newest_export(
    spark: SparkSession, path: str, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the most recently modified export under a path, if any, as an inbox row.

    Ties are broken by name, descending. Selection uses only the file listing, so no other file is opened.
    If the path points to a file, that file is used.
    """
    pattern = "*" if HadoopPath(spark, path).is_file() else EXPORT_PATTERNS[folder]
    latest_df = (
        list_files(spark, path, settings, pattern)
        .orderBy(desc("millis"), desc("uri"))
        .limit(1)
    )
    latest_df = materialize(
        latest_df.withColumn("file_id", lit(1).cast("long")), "newest-file"
    )
    if (latest_file := latest_df.first()) is None:
        return INBOX_FILES.with_notes(f"scan {CSV_SCAN_SCHEMA}").empty(spark)
    return _load_inbox_contents(latest_df, exact_path(latest_file.uri), folder)


def has_extension(*extensions: str) -> Column:
    """Check whether the file name has one of the given extensions, ignoring case."""
    return col("file_name").rlike(rf"(?i)\.(?:{'|'.join(extensions)})\z")


@built_once
def _csv_split_steps(folder: str) -> ColumnSteps:
    """Build the steps that add a CSV file's ``delimiter`` and ``lines``.

    Files must be comma-delimited UTF-8, except for uploads.
    """
    content = when(has_extension("csv"), col("content"))
    text = col("text")
    is_upload = folder == SHELL_UPLOAD
    return [
        {
            "text": (
                delimited.decode_text(content)
                if is_upload
                else delimited.decode_utf8(content)
            )
        },
        {"delimiter": delimited.detect_delimiter(text) if is_upload else lit(",")},
        {"lines": delimited.split_csv_lines(text, col("delimiter"))},
    ]


@built_once
def _get_record_cells(record: str, may_be_csv: bool) -> Column:
    """Return a record's existing cells, falling back to parsing its CSV line."""
    parsed = (
        [delimited.parse_csv_cells(expr(f"{record}.line"), col("delimiter"))]
        if may_be_csv
        else []
    )
    return coalesce(expr(f"{record}.cells"), *parsed)


def _rows(folder: str, extension: str) -> Column:
    """Return all rows of a file in the given format, including the header, or null if it is unreadable."""
    if extension == "csv":
        return expr(
            "transform(lines, (line, index) -> (index + 1 AS row_no, NULL AS cells, line))"
        )
    content = when(has_extension(extension), col("content"))
    if extension == "json":
        rows = parse_json_rows(content)
    elif folder == SHELL_EXPORT:
        rows = find_first(
            parse_workbook_sheets(content),
            lambda sheet: sheet["sheet_name"] == SHELL_EXPORT_SHEET,
        )["rows"]
    else:
        rows = get(parse_workbook_sheets(content), 0)["rows"]
    return transform(rows, lambda row: row.withField("line", lit(None).cast("string")))


@built_once
def _table_parsing_steps(folder: str) -> ColumnSteps:
    formats = FOLDER_FORMATS[folder]
    error = (
        when(~has_extension(*formats), "unsupported_extension")
        .when(expr("length(content) = 0"), "empty")
        .when(expr("rows IS NULL"), "damaged")
    )
    return [
        {"rows": coalesce(*(_rows(folder, extension) for extension in formats))},
        {
            "error": error,
            "header": coalesce(
                _get_record_cells("get(rows, 0)", "csv" in formats), array()
            ),
            "records": expr("coalesce(slice(rows, 2, size(rows)), array())"),
        },
    ]


def _get_scan_field(files: DataFrame, field: str) -> Column:
    """Return a ``scan`` metadata field, or null for files without it, including any not loaded from a path."""
    return col("scan")[field] if "scan" in files.columns else lit(None)


def file_key(files: DataFrame) -> Column:
    """Hash a file's name, modification time and content."""
    content_hashes = sha2("content", 256), _get_scan_field(files, "checksum")
    return sha2(concat_ws("|", "file_name", "modified_at", *content_hashes), 256)


def read_tables(files: DataFrame, folder: str) -> DataFrame:
    """Return one row per file in the folder, with its ``header`` and ``record_count``, or an ``error``.

    The error is 'unsupported_extension', 'empty' or 'damaged'. A Shell export missing its expected sheet counts
    as 'damaged'. Use ``explode_records`` to read the records.
    """
    files = repartition_if_few_files(files.filter(f"folder = '{folder}'"), "file_id")
    if "csv" in FOLDER_FORMATS[folder]:
        files = derive_columns(files, _csv_split_steps(folder))
    tables = derive_columns(files, _table_parsing_steps(folder)).drop(
        "content", "text", "lines", "rows"
    )
    return tables.withColumn(
        "record_count",
        coalesce(_get_scan_field(files, "records"), size("records").cast("long")),
    )


def explode_records(tables: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per record, with ``record_no``, ``row_no``, ``cells`` and its file's ``passthrough_cols``.

    A file with no records produces one row with ``record_no`` and ``row_no`` set to 0.
    """
    inline_files, scanned_records = _split_scanned_files(tables, *passthrough_cols)
    records = inline_files.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (position, record)"
    ).select(
        *passthrough_cols,
        expr("coalesce(position + 1, 0) AS record_no"),
        expr("coalesce(record.row_no, 0) AS row_no"),
        _get_record_cells("record", "delimiter" in tables.columns).alias("cells"),
    )
    if scanned_records is None:
        return records
    return records.union(
        scanned_records.selectExpr(*passthrough_cols, "row_no - 1", "row_no", "cells")
    )


def _split_scanned_files(
    files: DataFrame, *passthrough_cols: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the files with inline records, and the scanned files' records (if any) with ``passthrough_cols``."""
    if (
        "scan" not in files.columns
        or (records := scan_records(files.select("scan").dropna())) is None
    ):
        return files, None
    scanned_files = files.filter("scan IS NOT NULL").select(
        "scan.uri", *passthrough_cols
    )
    return files.filter("scan IS NULL"), records.join(
        materialize(scanned_files, "scanned-files"), "uri"
    )


def extract_record_rows(
    tables: DataFrame, column_names: Sequence[str], positions: Column
) -> DataFrame:
    """Return one row per record with the given columns. A file with no records produces one row with ``row_no`` 0.

    ``positions`` is evaluated per file and gives the 1-based source position of each column, or 0 if it is
    missing. The file's ``error`` and ``file_*`` columns are passed through.
    """
    file_cols = [
        column
        for column in tables.columns
        if column.startswith("file_") or column == "error"
    ]
    records = explode_records(
        tables.withColumn("positions", positions), *file_cols, "positions"
    )
    cell_exprs = (
        f"get(cells, int(positions[{index}]) - 1) AS {name}"
        for index, name in enumerate(column_names)
    )
    return records.selectExpr(*file_cols, "row_no", *cell_exprs)


def unpivot_records(tables: DataFrame) -> DataFrame:
    """Unpivot to one row per file, record and named column. For duplicate column names, keep the first."""
    names_expr = (
        "array_distinct(filter(header, name -> name != '' AND record_count > 0))"
    )
    columns = expr(
        f"transform({names_expr}, name -> (name, int(array_position(header, name)) - 1 AS index))"
    )
    records = explode_records(
        tables.withColumn("columns", columns), "file_id", "columns"
    )
    named_cells = expr(
        "transform(columns, column -> (column.name AS column_name, get(cells, column.index) AS text))"
    )
    cells = explode_without_recompute(
        records.withColumn("named", named_cells), "named", "cell_no", "cell"
    )
    return cells.selectExpr(
        "file_id", "record_no", "cell.column_name", "nullif(cell.text, '') AS cell_text"
    )


def read_csv_upload_rows(files: DataFrame) -> DataFrame:
    """Return one row per record in the uploaded CSV files, with the detected encoding and delimiter."""
    uploads = repartition_if_few_files(
        files.filter(f"folder = '{SHELL_UPLOAD}'").filter(has_extension("csv")),
        "file_id",
    )
    encoding = coalesce(
        _get_scan_field(files, "encoding"), delimited.detect_encoding(col("content"))
    )
    decoded_files = derive_columns(
        uploads.withColumn("encoding", encoding), _csv_split_steps(SHELL_UPLOAD)
    )
    output_cols = ("file_id", "row_no", "encoding", "delimiter", "cells")
    records = explode_without_recompute(decoded_files, "lines", "row_no", "line")
    records = records.withColumn(
        "cells", delimited.parse_csv_cells(col("line"), col("delimiter"))
    ).select(*output_cols)
    _, scanned_records = _split_scanned_files(
        decoded_files, "file_id", "encoding", "delimiter"
    )
    return (
        records
        if scanned_records is None
        else records.union(scanned_records.select(*output_cols))
    )


def read_sheets(files: DataFrame) -> DataFrame:
    """Return one row per workbook sheet. A corrupt workbook produces one row with null sheet columns."""
    workbooks = repartition_if_few_files(files.filter(has_extension("xlsx")), "file_id")
    sheets = workbooks.select(
        "file_id", "file_name", posexplode_outer(parse_workbook_sheets(col("content")))
    )
    return sheets.selectExpr(
        "file_id", "file_name", "pos IS NULL AS damaged", "pos + 1 AS sheet_no", "col.*"
    )


def explode_sheet_rows(sheets: DataFrame) -> DataFrame:
    """Explode each sheet into its non-empty rows."""
    return sheets.selectExpr("file_id", "sheet_no", "sheet_name", "inline(rows)")


def select_latest_exports(
    files: DataFrame, explicit_paths: Mapping[str, str] | None = None
) -> DataFrame:
    """Select each card provider's most recently modified export. ``explicit_paths`` overrides the source per folder.

    Selection reads only names and modification times. The resulting file IDs (at most two) are applied as a
    filter, so the scan can skip the contents of the other files.
    """
    explicit_paths = explicit_paths or {}
    latest_per_folder = (
        files.filter(IS_EXPORT)
        .groupBy("folder")
        .agg(expr("max_by(file_id, (modified_at, file_id))"))
    )
    file_ids = [
        file_id
        for folder, file_id in latest_per_folder.collect()
        if folder not in explicit_paths
    ]
    explicit_exports = (
        land_newest_export(files.sparkSession, path, folder)
        for folder, path in explicit_paths.items()
    )
    inbox_exports = files.filter(col("file_id").isin(file_ids))
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        explicit_exports,
        inbox_exports,
    )
