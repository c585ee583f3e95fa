import numpy as np
import pyarrow as pa
import pytest

from fleetfuel.llm import neighbours, queries
from fleetfuel.llm.neighbours import (
    Tile,
    early_abandon_thresholds,
    build_indexes,
    measure_recall,
    search,
    search_indexes,
    prune_candidate_pairs,
)
from tests.builders import values
from tests.llm.support import write_data_folder

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def table(vectors):
    return pa.table(
        {
            "vec_id": np.arange(len(vectors)),
            "embedding": list(vectors.astype(np.float32)),
        }
    )


def test_query_has_high_recall_and_exact_distances(spark, tmp_path):
    vectors = (
        np.random.default_rng(0)
        .normal(size=(6000, 40))
        .astype(np.float32)
        .astype(float)
    )
    vectors[::3] = vectors[0]
    result_df = queries.nearest_neighbours(
        spark, write_data_folder(tmp_path, embeddings=table(vectors))
    )
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    rows = values(result_df, *result_df.columns)
    hits = []
    for query_id in range(0, 6000, 100):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        _, ranks, ids, scores = zip(*(row for row in rows if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and sorted(zip(scores, ids)) == list(
            zip(scores, ids)
        )
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        if query_id % 3:
            hits += [vec_id in ids for vec_id in expected_ids]
        else:
            assert list(ids) == expected_ids
    assert np.mean(hits) >= 0.95


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(1)
    vectors = 6 * rng.normal(size=(30, 24))[rng.integers(0, 30, 4000)] + rng.normal(
        size=(4000, 24)
    )
    vectors_df = spark.createDataFrame(table(vectors))
    [index] = build_indexes(vectors_df)
    assert index.list_sizes.sum() == 4000 and index.probes < len(index.centroids) / 4
    assert measure_recall(index, vectors_df.filter("vec_id % 50 = 0")) >= 0.95


def test_inverted_list_count_scales_beyond_sample_limit(spark):
    vectors_df = spark.createDataFrame(
        table(np.random.default_rng(4).normal(size=(20_000, 6)))
    )
    [index] = build_indexes(vectors_df, neighbours.IndexOptions(sample_rows=500))
    assert (
        index.list_sizes.sum() == 20_000
        and len(index.centroids) > 100
        and index.probes < 15
    )
    assert measure_recall(index, vectors_df.filter("vec_id % 100 = 0")) >= 0.95


def test_large_inverted_list_is_partitioned_without_losing_neighbours(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(neighbours, "_TILE_NUMBERS", 64 * 20)
    monkeypatch.setattr(neighbours, "_TILES_PER_PART", 2)
    vectors = (
        np.random.default_rng(3).normal(size=(600, 8)).astype(np.float32).astype(float)
    )
    vectors[::3] = vectors[0]
    vectors_df = cluster_like.createDataFrame(table(vectors))
    [index] = build_indexes(vectors_df, neighbours.IndexOptions(centroid_bytes=64))
    assert index.list_sizes.tolist() == [600]

    tile_pairs = neighbours._join_query_tiles(
        index, cluster_like.sql("SELECT 0 AS list")
    )
    part_counts = (
        tile_pairs.selectExpr("part", "explode(stored.ids)").groupBy("part").count()
    )
    sizes = values(part_counts, "count")
    assert sum(sizes) == 600 and max(sizes) <= 150

    result_df = search(index, vectors_df.filter("vec_id < 6"), k=3, significance=0)
    ranked = (
        np.argsort(np.linalg.norm(vectors - vector, axis=1), kind="stable")
        for vector in vectors[:6]
    )
    expected = [
        (query_id, *hit)
        for query_id, ids in enumerate(ranked)
        for hit in enumerate(ids[ids != query_id][:3], 1)
    ]
    assert values(result_df, "query_id", "rank", "vec_id") == expected


def test_skips_duplicate_vectors_that_cannot_rank_in_top_k():
    vectors = np.array([[1.0, 1], [2, 1], [1, 1], [1, 1], [1, 1], [2, 1], [1, 2]])
    assert Tile(np.arange(7), vectors, [vectors]).contenders(2).ids.tolist() == [
        0,
        1,
        2,
        3,
        5,
        6,
    ]


def test_early_abandoning_prunes_far_candidates_and_rarely_near_ones():
    rng = np.random.default_rng(2)
    directions = rng.normal(size=(20_000, 64))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)

    def measure_pass_rate(distance, blocks):
        query, candidates = (
            Tile(ids, vectors, np.hsplit(vectors, 4)[:blocks])
            for ids, vectors in (
                (np.array([-1]), np.zeros((1, 64))),
                (np.arange(20_000), distance * directions),
            )
        )
        return (
            len(
                prune_candidate_pairs(
                    query, candidates, np.ones(1), early_abandon_thresholds(64, 0.01)
                )[1]
            )
            / 20_000
        )

    assert measure_pass_rate(1, blocks=1) == pytest.approx(0.99, abs=0.003)
    assert measure_pass_rate(1, blocks=4) > 0.97
    assert measure_pass_rate(1.5, blocks=2) < 0.05


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (5, [1.0, 2.0]),
        (5, [1.0, 2.0]),
        (5, [9.0, 9.0]),
        (3, [1.0, -2.0]),
        (4, [3e38, 0.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
        (20, [1.0, 2.0, 3.0]),
        (6, [1.0, 2.0, 7.0]),
    ]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS list", "0 AS vector", "0 AS rank"
    )
    result_df = search_indexes(
        build_indexes(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert values(result_df, *result_df.columns) == [
        (0, 1, 3, 2),
        (0, 2, 5, 2),
        (0, 3, 4, pytest.approx(3e38)),
        (20, 1, 6, 4),
    ]


def test_empty_index_returns_no_results(spark):
    indexes = build_indexes(spark.createDataFrame([], VECTOR_SCHEMA))
    assert search_indexes(
        indexes, spark.createDataFrame([(1, [1.0])], VECTOR_SCHEMA)
    ).isEmpty()
