"""Test ranking and row numbering on skewed data, where one key holds half of all rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, row_number

from fleetfuel.scaling.ordering import (
    sort_into_slices,
    next_id,
    add_row_numbers,
    top_per_group,
)
from tests.builders import values


@pytest.fixture
def skewed(cluster_like):
    """Return a skewed DataFrame. All rows of the hot key have the same score, so id is the only tiebreaker."""
    return cluster_like.range(8000, numPartitions=4).selectExpr(
        "id",
        "if(id % 2 = 0, 'hot', string(id % 101)) AS name",
        "if(id % 2 = 0, 0, hash(id) % 9) AS score",
    )


def rank_with_single_window(df):
    return df.withColumn(
        "rank_no",
        row_number().over(Window.partitionBy("name").orderBy(desc("score"), "id")),
    )


def test_add_row_numbers_matches_single_window(skewed):
    result = add_row_numbers(skewed, ["name"], [desc("score"), "id"], "rank_no")
    assert values(result, "id", "rank_no") == values(
        rank_with_single_window(skewed), "id", "rank_no"
    )


def test_hot_key_is_distributed_evenly_across_slices(skewed):
    sizes = values(
        sort_into_slices(skewed, ["name", "score", "id"]).groupBy("slice").count(),
        "count",
    )
    assert len(sizes) == 8
    assert max(sizes) < 1500


@pytest.mark.parametrize("limit", [5, 1500])
def test_top_per_group_matches_single_window(skewed, limit):
    result = top_per_group(skewed, ["name"], [desc("score"), "id"], limit)
    assert values(result, "id", "rank_no") == values(
        rank_with_single_window(skewed).filter(f"rank_no <= {limit}"), "id", "rank_no"
    )


def test_new_ids_continue_from_max_existing_id_in_row_order(skewed):
    ids = [
        new_id
        for _, new_id in values(
            skewed.orderBy("id").withColumn("new", next_id(skewed, "id")), "id", "new"
        )
    ]
    assert ids == sorted(set(ids))
    assert ids[0] == 8000
