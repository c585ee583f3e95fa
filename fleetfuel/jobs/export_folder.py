"""Export of monthly reports and daily tank lists to stable, user-facing paths."""

import re
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, regexp_replace

from fleetfuel.filesystem import HadoopPath, TemporaryFolder
from fleetfuel.tables import Table, project
from fleetfuel.warehouse import Transaction, WriteResult

# Maps each exportable table to its display name, per-period folder pattern and subfolder.
DATASETS = {
    "report_summary": ("Summary", "fuel_report_%s", "/Summary"),
    "report_details": ("Details", "fuel_report_%s", "/Details"),
    "report_alerts": ("Alerts", "fuel_report_%s", "/Alerts"),
    "tank_ranking": ("Tanks", "fuel_tank_dashboard_%s.csv", ""),
}
_UNSAFE_PATH_CHARS = "[^0-9A-Za-z-]"


@dataclass(frozen=True)
class Export:
    """One exported period of a table. ``path`` is relative to the export folder."""

    table: Table
    dataset: str
    period: str
    path: str


class ExportFolder:
    """Export destination that stores each dataset as a folder of ordered part files, starting at ``part-00000``.

    Spark writes to a staging folder, and new files are then moved into place. Existing files are overwritten by
    copying, which streams the bytes through the driver. Exported files are never deleted: if a dataset shrinks, its
    trailing files are left with no rows. Overwrites are not atomic, so a dataset may be incomplete during a write, or
    until an interrupted write is rerun.

    Attributes:
        exports: The exports written by this instance.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.exports: list[Export] = []

    def write(
        self, _tx: Transaction, table: Table, df: DataFrame, periods: Collection
    ) -> WriteResult:
        """Overwrite only the given ``periods`` with ``df``. A period with no rows gets a schema-only file."""
        dataset, pattern, subfolder = DATASETS[table.name]
        period_col = regexp_replace(
            col(table.partition).cast("string"), _UNSAFE_PATH_CHARS, "_"
        )
        period_names = {
            re.sub(_UNSAFE_PATH_CHARS, "_", str(period)) for period in periods
        }
        exports = [
            Export(table, dataset, name, pattern % name + subfolder)
            for name in sorted(period_names)
        ]
        output_df = project(df, table.schema).withColumn(
            "path", format_string(pattern, period_col)
        )
        with self._staged(
            table,
            output_df.drop(table.partition) if table.format == "csv" else output_df,
            "path",
        ) as staging:
            self._place(
                table,
                staging,
                {
                    export.path: f"rows/path={pattern % export.period}"
                    for export in exports
                },
            )
        self.exports.extend(exports)
        return WriteResult(
            lambda: self.read(table, [export.path for export in exports])
        )

    def write_whole(self, table: Table, df: DataFrame) -> None:
        """Overwrite the unpartitioned dataset named after the table."""
        with self._staged(table, project(df, table.schema)) as staging:
            self._place(table, staging, {table.name: "rows"})

    def read(self, table: Table, paths: Collection[str]) -> DataFrame:
        """Read all rows under ``paths``, skipping paths that do not exist."""
        existing_paths = [
            location
            for path in paths
            if HadoopPath(self.spark, location := f"{self.location}/{path}").exists()
        ]
        empty_df = table.empty(self.spark)
        empty_df = empty_df.drop(table.partition) if table.format == "csv" else empty_df
        return (
            self.spark.read.load(
                existing_paths, table.format, empty_df.schema, **table.options
            )
            if existing_paths
            else empty_df
        )

    @contextmanager
    def _staged(
        self, table: Table, df: DataFrame, *partition_cols: str
    ) -> Iterator[str]:
        """Yield a temporary staging folder with ``df`` under ``rows`` and a schema-only file under ``blank``."""
        staging = TemporaryFolder(self.spark, self.location, "_staging")
        try:
            df.write.partitionBy(*partition_cols).save(
                f"{staging.location}/rows", table.format, **table.options
            )
            df.drop(*partition_cols).limit(0).write.save(
                f"{staging.location}/blank", table.format, **table.options
            )
            yield staging.location
        finally:
            staging.remove()

    def _place(
        self, table: Table, staging: str, source_by_target: dict[str, str]
    ) -> None:
        [empty_part] = HadoopPath(self.spark, f"{staging}/blank/part-*").matches()

        def publish_dataset(target_path: str, source_path: str) -> None:
            target = HadoopPath(self.spark, f"{self.location}/{target_path}")
            target.make_folder()
            existing_parts = [
                name
                for name in target.children()
                if re.fullmatch(rf"part-\d+\.{table.format}", name)
            ]
            staged_parts = sorted(
                HadoopPath(self.spark, f"{staging}/{source_path}/part-*").matches()
            )
            for index, (part, _) in enumerate(
                zip_longest(
                    staged_parts or [empty_part], existing_parts, fillvalue=empty_part
                )
            ):
                name = f"part-{index:05d}.{table.format}"
                if name in existing_parts or part == empty_part:
                    HadoopPath(self.spark, part).copy_to(f"{target.location}/{name}")
                else:
                    HadoopPath(self.spark, part).move_to(f"{target.location}/{name}")

        with ThreadPoolExecutor() as pool:
            list(pool.map(publish_dataset, source_by_target, source_by_target.values()))
