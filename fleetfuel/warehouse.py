"""Tables stored as plain Spark output folders and committed atomically through a manifest file.

Parquet has no transactions, and Spark cannot overwrite a folder that it is reading. Every write therefore
goes to a new folder, and a job commits by publishing a versioned JSON manifest of each table's current
folders. A job that stops before committing leaves the tables unchanged. Nothing is deleted here; superseded
folders are listed for external cleanup. Only one writer is supported at a time: a concurrent writer fails
when it tries to publish a version that already exists.
"""

import json
import time
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetfuel.filesystem import NO_SUCCESS_FILE_OPTIONS, HadoopPath
from fleetfuel.session import configure_session
from fleetfuel.tables import Table, project


@dataclass(frozen=True)
class Contents:
    """A table's data locations: managed folders, plus any adopted external dataset minus its replaced partitions."""

    folders: list[str] = field(default_factory=list)
    adopted: str | None = None
    replaced: list[str] = field(default_factory=list)

    def without(self, partitions: set[str]) -> "Contents":
        retained = [
            folder
            for folder in self.folders
            if unquote(folder.rpartition("=")[2]) not in partitions
        ]
        return Contents(
            retained,
            self.adopted,
            sorted(partitions.union(self.replaced)) if self.adopted else [],
        )


class Snapshot:
    """A view of all tables as of a single commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        commit = HadoopPath(spark, f"{root}/_commits/*.json").last_match()
        manifest = (
            json.loads(HadoopPath(spark, f"{root}/_commits/{commit}").read_text())
            if commit
            else {}
        )
        self._version = int(commit.removesuffix(".json")) if commit else 0
        self._tables = {
            name: Contents(**contents) for name, contents in manifest.items()
        }

    def read(self, table: Table) -> DataFrame:
        """Read a table. If it has never been written, return an empty DataFrame with its schema."""
        contents = self.contents(table)
        if contents.adopted is None:
            return self._scan(table, contents.folders)
        external_df = self.spark.read.schema(table.schema).parquet(contents.adopted)
        if contents.replaced:
            external_df = external_df.filter(
                ~col(table.partition).isin(contents.replaced)
            )
        if not contents.folders:
            return project(external_df, table.schema)
        return self._scan(table, contents.folders).unionByName(external_df)

    def has(self, table: Table) -> bool:
        """Return whether the table has any files."""
        return self.contents(table) != Contents()

    def folders(self, table: Table) -> list[str]:
        """List the folders containing the table's current files, for consumers outside Spark."""
        return [
            f"{self.root}/{table.name}/{folder}"
            for folder in self.contents(table).folders
        ]

    def superseded_folders(self, table: Table) -> list[str]:
        """List table folders this commit no longer references, excluding those of later or in-flight transactions."""
        base = f"{self.root}/{table.name}"
        current = set(self.contents(table).folders)
        paths = HadoopPath(
            self.spark, f"{base}/batch=v*" + ("/*=*" if table.partition else "")
        ).matches()
        folders = (path[path.rindex("batch=v") :] for path in paths)
        candidates = (
            name
            for name in folders
            if int(name.removeprefix("batch=v").partition("-")[0]) <= self._version
        )
        return [f"{base}/{name}" for name in candidates if name not in current]

    def contents(self, table: Table) -> Contents:
        return self._tables.get(table.name, Contents())

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        base = f"{self.root}/{table.name}"
        reader = (
            self.spark.read.format(table.format)
            .schema(table.schema)
            .options(basePath=base, **table.options)
        )
        return reader.load([f"{base}/{folder}" for folder in folders]).transform(
            project, table.schema
        )


@dataclass(frozen=True)
class WriteResult:
    """The result of a single write. ``read`` loads exactly the written rows from the new files."""

    read: Callable[[], DataFrame]


class Transaction(Snapshot):
    """The changes made by one job run. Writes are visible only within the transaction until it is published."""

    def __init__(self, spark: SparkSession, root: str, as_of: datetime):
        super().__init__(spark, root)
        self.as_of = as_of
        self._opened = time.monotonic()

    def clock(self) -> datetime:
        """Return the run's start time plus the elapsed time."""
        return self.as_of + timedelta(seconds=round(time.monotonic() - self._opened))

    def adopt(self, table: Table, path: str) -> None:
        """Register an external Parquet dataset as the table's contents, without copying or ever modifying it."""
        self._tables[table.name] = Contents(adopted=path)

    def append(self, table: Table, df: DataFrame) -> WriteResult:
        return self.replace(table, df, partitions=())

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection | None = None
    ) -> WriteResult:
        """Overwrite ``partitions`` (all by default) with ``df``. Rows belonging to other partitions are appended."""
        folders = self._write(table, df)
        self._switch(table, partitions, folders)
        return WriteResult(lambda: self._scan(table, folders))

    def drop(self, table: Table, partitions: Collection) -> None:
        """Drop ``partitions`` so that none of their rows remain in the table's current files.

        Managed folders are simply omitted from the commit. An adopted dataset mixes partitions
        within its files, so its remaining rows are rewritten.
        """
        self._switch(table, partitions, [])
        if self.contents(table).adopted:
            self.replace(table, self.read(table))

    def publish(self) -> None:
        staging_path = HadoopPath(
            self.spark, f"{self.root}/_commits/{uuid.uuid4().hex}.draft"
        )
        staging_path.write_text(
            json.dumps(
                {name: asdict(contents) for name, contents in self._tables.items()}
            )
        )
        staging_path.move_to(f"{self.root}/_commits/{self._version + 1:010d}.json")

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        batch = f"batch=v{self._version + 1}-{uuid.uuid4().hex}"
        path = f"{self.root}/{table.name}/{batch}"
        writer = project(df, table.schema).write.options(
            **NO_SUCCESS_FILE_OPTIONS, **table.options
        )
        writer.save(path, table.format, partitionBy=table.partition)
        if table.partition is None:
            return [batch]
        return [
            f"{batch}/{name}"
            for name in HadoopPath(self.spark, path).children()
            if "=" in name
        ]

    def _switch(
        self, table: Table, partitions: Collection | None, folders: list[str]
    ) -> None:
        retained = (
            Contents()
            if partitions is None
            else self.contents(table).without(set(map(str, partitions)))
        )
        self._tables[table.name] = replace(retained, folders=retained.folders + folders)


class Warehouse:
    """The stored tables under one root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.root = root.rstrip("/")

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.root)

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self, as_of: datetime) -> Iterator[Transaction]:
        """Commit all writes in the block atomically, or none if it raises. ``as_of`` is used to timestamp rows."""
        transaction = Transaction(self.spark, self.root, as_of)
        yield transaction
        transaction.publish()
