"""Tests for writes and row numbering when every task fails partway through its first attempt."""

from pyspark import TaskContext

from fleetfuel.jobs.loading import generate_ids, rewrite_table
from fleetfuel.scaling.ordering import add_row_numbers
from fleetfuel.tables import Table
from tests.builders import values
from tests.support import NOW

NUMBERS_TABLE = Table(
    "numbers", "row_id bigint, id bigint, year_month string", "year_month"
)


def make_flaky_range(spark, num_rows):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    return spark.range(num_rows, numPartitions=4).mapInArrow(
        fail_first_attempt, "id bigint"
    )


def test_rows_are_written_numbered_and_counted_once(spark, warehouse):
    with warehouse.transaction(NOW) as tx:
        df = make_flaky_range(spark, 1000).selectExpr("id", "'2026-05' AS year_month")
        assert rewrite_table(
            tx,
            NUMBERS_TABLE,
            df.withColumn("row_id", generate_ids(tx, NUMBERS_TABLE)),
            n="count(*)",
        ).counts == {"n": 1000}
    assert values(
        warehouse.read(NUMBERS_TABLE),
        "count(*)",
        "count(DISTINCT id)",
        "count(DISTINCT row_id)",
    ) == [(1000,) * 3]


def test_row_numbers_have_no_gaps(cluster_like):
    numbered_df = add_row_numbers(
        make_flaky_range(cluster_like, 1000), [], ["id"], "line_no"
    )
    assert values(numbered_df, "id", "line_no") == [
        (number, number + 1) for number in range(1000)
    ]
