import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_table(corpus_dir):
    return lambda name: pq.read_table(f"{corpus_dir}/{name}.parquet")
