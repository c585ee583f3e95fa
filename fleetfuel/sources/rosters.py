"""Read roster workbooks, which list driver-to-vehicle assignments as of the date in the file name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    exists,
    reverse,
    struct,
    transform,
)

from fleetfuel.functions.arrays import (
    element_at_position,
    evaluate_once,
    find_position,
    find_first,
    string_array_literal,
)
from fleetfuel.functions.identifiers import clean_plate, has_plate
from fleetfuel.functions.reuse import built_once
from fleetfuel.functions.text import first_match, single_spaced
from fleetfuel.functions.times import DOTTED_DATE, parse_time
from fleetfuel.scaling.placement import filter_without_pushdown
from fleetfuel.sources.inbox import ROSTER, read_sheets

# Sheet names for the main fleet and the substitute vehicles.
ROSTER_SHEETS = ("Список легкового автотранспорта", "Подменные Yedekler")
# Each column's bilingual header, followed by any aliases. Either half of the bilingual header also matches.
ROSTER_HEADERS = {
    "plate": ("Гос рег знак / PLAKA", "Plaka"),
    "vehicle_model": ("Марка, модель / Marka, model",),
    "grade": ("Грейд / SCALA", "Scala"),
    "user_name": ("Пользователь / KULLANICI", "Kullanıcı"),
    "job_position": ("Должность / GÖREVİ", "Görevi"),
    "directorate": ("Дирекция / Directorate",),
}
LAST_HEADER_ROW = 3


def _to_header_candidate(row: Column) -> Column:
    """Treat a sheet row as a candidate header and return its row number and the position of each roster column."""

    def find_column_position(names: Column, headers: tuple[str, ...]) -> Column:
        accepted_names = string_array_literal([*headers, *headers[0].split(" / ")])
        return find_position(names, lambda name: array_contains(accepted_names, name))

    def build_candidate(names: Column) -> Column:
        positions = (
            find_column_position(names, headers).alias(column)
            for column, headers in ROSTER_HEADERS.items()
        )
        return struct(row["row_no"].alias("row_no"), *positions)

    return evaluate_once(transform(row["cells"], single_spaced), build_candidate)


@built_once
def _detect_sheet_header() -> Column:
    """Find the header: the last of a sheet's leading ``rows`` that names a plate column with a plate below it."""
    rows = col("rows")

    def has_vehicles(header: Column) -> Column:
        return (header["plate"] > 0) & exists(
            rows,
            lambda row: (row["row_no"] > header["row_no"])
            & has_plate(element_at_position(row["cells"], header["plate"])),
        )

    candidate_rows = F.filter(
        F.slice(rows, 1, LAST_HEADER_ROW), lambda row: row["row_no"] <= LAST_HEADER_ROW
    )
    return find_first(
        transform(reverse(candidate_rows), _to_header_candidate), has_vehicles
    )


def read_rosters(files: DataFrame) -> DataFrame:
    """Read roster files into one row per listed vehicle, skipping corrupt files and sheets without a header."""
    date_text = first_match("file_name", DOTTED_DATE)
    roster_date = parse_time(date_text).cast("date")
    rosters = files.filter(f"folder = '{ROSTER}'").filter(
        date_text.isNull() | roster_date.isNotNull()
    )
    sheets = (
        read_sheets(rosters)
        .filter(col("sheet_name").isin(*ROSTER_SHEETS))
        .withColumns({"header": _detect_sheet_header(), "roster_date": roster_date})
    )
    rows = sheets.selectExpr(
        "file_id", "file_name", "sheet_name", "roster_date", "header", "inline(rows)"
    )
    vehicles = filter_without_pushdown(rows, "row_no > header.row_no").selectExpr(
        "file_id",
        "file_name AS driver_file_name",
        "sheet_name AS driver_sheet_name",
        "roster_date",
        "row_no",
        *(
            f"if(header.{column} = 0, '', get(cells, header.{column} - 1)) AS {column}"
            for column in ROSTER_HEADERS
        ),
    )
    return filter_without_pushdown(
        vehicles.withColumn("plate", clean_plate("plate")), "plate != ''"
    )
