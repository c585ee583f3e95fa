from pathlib import Path
from types import SimpleNamespace

import pytest

from fleetfuel.scratch import (
    get_checkpoint_folder,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from fleetfuel.tables import Table
from tests.builders import make_df, values
from tests.support import NOW

PARTITIONED_TABLE = Table("monthly", "year_month string, note string", "year_month")
UNPARTITIONED_TABLE = Table("plain", "note string")


def make_notes_df(spark, **months):
    return make_df(
        spark,
        PARTITIONED_TABLE,
        *({"year_month": month, "note": note} for note, month in months.items())
    )


def test_unwritten_table_reads_as_empty_with_schema(warehouse):
    assert warehouse.read(PARTITIONED_TABLE).columns == ["year_month", "note"]
    assert warehouse.read(PARTITIONED_TABLE).isEmpty()


def test_replace_overwrites_or_clears_only_specified_partitions(
    spark, warehouse, stock
):
    stock(
        PARTITIONED_TABLE,
        *(
            {"year_month": month, "note": "adopted"}
            for month in ("2026-01", "2026-02", "2026-03")
        )
    )
    with warehouse.transaction(NOW) as tx:
        tx.append(
            PARTITIONED_TABLE,
            make_notes_df(
                spark, appended="2026-01", dropped="2026-02", escaped="05/2026"
            ),
        )
    with warehouse.transaction(NOW) as tx:
        tx.replace(
            PARTITIONED_TABLE,
            make_notes_df(spark, new="2026-03"),
            ["2026-02", "2026-03", "05/2026"],
        )
    assert values(warehouse.read(PARTITIONED_TABLE), "year_month", "note") == [
        ("2026-01", "adopted"),
        ("2026-01", "appended"),
        ("2026-03", "new"),
    ]


def test_interrupted_transaction_leaves_tables_unchanged(spark, warehouse, stock):
    stock(UNPARTITIONED_TABLE, {"note": "before"})
    with pytest.raises(KeyboardInterrupt), warehouse.transaction(NOW) as tx:
        tx.replace(UNPARTITIONED_TABLE, make_notes_df(spark, after="2026-01"))
        tx.append(PARTITIONED_TABLE, make_notes_df(spark, after="2026-01"))
        assert values(tx.read(UNPARTITIONED_TABLE), "note") == ["after"]
        raise KeyboardInterrupt
    assert values(warehouse.read(UNPARTITIONED_TABLE), "note") == ["before"]
    assert warehouse.read(PARTITIONED_TABLE).isEmpty()


def test_concurrent_transactions_reject_second_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction(NOW) as outer_tx:
        outer_tx.append(UNPARTITIONED_TABLE, make_notes_df(spark, slow="2026-01"))
        with warehouse.transaction(NOW) as inner_tx:
            inner_tx.append(UNPARTITIONED_TABLE, make_notes_df(spark, quick="2026-01"))
    assert values(warehouse.read(UNPARTITIONED_TABLE), "note") == ["quick"]


def test_snapshot_stays_readable_after_later_commits(spark, warehouse):
    with warehouse.transaction(NOW) as tx:
        tx.append(UNPARTITIONED_TABLE, make_notes_df(spark, old="2026-01"))
    snapshot = warehouse.snapshot()
    with warehouse.transaction(NOW) as tx:
        tx.replace(UNPARTITIONED_TABLE, make_notes_df(spark, new="2026-01"))
    assert values(snapshot.read(UNPARTITIONED_TABLE), "note") == ["old"]


def test_every_committed_folder_is_current_or_superseded(spark, warehouse):
    with warehouse.transaction(NOW) as tx:
        tx.append(
            PARTITIONED_TABLE,
            make_notes_df(spark, replaced="2026-01", dropped="05/2026", kept="2026-03"),
        )
    with warehouse.transaction(NOW) as tx:
        tx.replace(PARTITIONED_TABLE, make_notes_df(spark, new="2026-01"), ["2026-01"])
        tx.drop(PARTITIONED_TABLE, ["05/2026"])
    committed_folders = {
        str(folder)
        for folder in Path(warehouse.root, PARTITIONED_TABLE.name).glob("*/*=*")
    }
    with warehouse.transaction(NOW) as uncommitted_tx:
        uncommitted_tx.append(
            PARTITIONED_TABLE, make_notes_df(spark, unpublished="2026-01")
        )
        snapshot = warehouse.snapshot()
        superseded = snapshot.superseded_folders(PARTITIONED_TABLE)
    assert sorted(superseded + snapshot.folders(PARTITIONED_TABLE)) == sorted(
        committed_folders
    )
    assert values(spark.read.parquet(*superseded), "note") == ["dropped", "replaced"]
    assert snapshot.superseded_folders(UNPARTITIONED_TABLE) == []


def test_scratch_tables_use_checkpoint_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_folder = Path(create_scratch_folder(spark, "test").removeprefix("file:"))
    with scratch_scope(spark):
        files = [
            Path(file.removeprefix("file:"))
            for file in materialize(spark.range(1), "test").inputFiles()
        ]
        assert all(
            file.exists() and unscoped_folder.parent in file.parents for file in files
        )
    assert not any(file.exists() for file in files)
    assert unscoped_folder.exists()
    assert unscoped_folder.parent == Path(
        get_checkpoint_folder(spark).removeprefix("file:")
    )


def test_cluster_requires_configured_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
