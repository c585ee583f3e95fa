"""Helpers for building small test corpora. All texts, languages and insults in this directory are synthetic."""

import random
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "north": "ka ri to na mu ke si ho".split(),
    "south": "bla gre zon dul fèr pui eau ch".split(),
    "east": "да мо ри ку ле ст жи на".split(),
}


def prose(seed, length, language="north"):
    """Generate a list of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(length)
    ]


def make_document_table(rows):
    """Build an Arrow table from (ID, text or word list) rows, optionally followed by language and source."""
    records = [
        (doc_id, " ".join(text) if isinstance(text, list) else text, *rest)
        for doc_id, text, *rest in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in records], DOCUMENT_SCHEMA
    )


def documents(spark, rows, clashing=()):
    """Build a two-partition document DataFrame, adding the ``clashing`` columns to test name collisions."""
    df = spark.createDataFrame(make_document_table(rows)).repartition(2)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in clashing))


def write_data_folder(path, **tables):
    for name, table in tables.items():
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.toArrow().to_pylist()}


def run_sql_by_id(statement, **tables):
    with duckdb.connect() as conn:
        for name, table in tables.items():
            conn.register(name, table)
        result = conn.sql(statement)
        return {row[0]: dict(zip(result.columns, row)) for row in result.fetchall()}


def run_concurrently(*jobs):
    """Return the results of small Spark jobs, run concurrently because they mostly wait on query planning."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return list(pool.map(lambda job: job(), jobs))
