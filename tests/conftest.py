import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetfuel.session import build_session, configure_session
from fleetfuel.warehouse import Warehouse
from tests.builders import make_arrow_table, as_arrow
from tests.odd_rows import ODD_ROWS
from tests.support import NOW, TABLE_NAMES, Sample


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.sql.ui.explainMode": "simple",
        # Use a DST time zone different from the fleet's; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = build_session("local[*,2]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def cluster_like(spark):
    """Return a session with partition coalescing and auto-broadcast joins disabled to mimic large-scale plans."""
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root, tmp_path_factory):
    """Return the smallest sample dataset combined with the edge-case rows."""
    sample_dir = tmp_path_factory.mktemp("sample")
    for name in TABLE_NAMES:
        base_table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        edge_cases = make_arrow_table(base_table.schema, ODD_ROWS.get(name, list)())
        pq.write_table(
            pa.concat_tables([edge_cases, base_table]), sample_dir / f"{name}.parquet"
        )
    return Sample(sample_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stock(warehouse, tmp_path_factory):
    """Return a helper that overwrites a warehouse table with the given rows."""

    def seed_table(table, *rows):
        path = tmp_path_factory.mktemp(table.name) / "rows.parquet"
        pq.write_table(as_arrow(table, rows), path)
        with warehouse.transaction(NOW) as tx:
            tx.adopt(table, str(path))

    return seed_table


@pytest.fixture
def run(warehouse):
    """Return a helper that runs a job in its own transaction."""

    def run_job(job, *args, as_of=NOW, **kwargs):
        with warehouse.transaction(as_of) as tx:
            return job(tx, *args, **kwargs)

    return run_job
