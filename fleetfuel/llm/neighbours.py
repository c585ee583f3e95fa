"""Approximate nearest neighbour search with adaptive dimension sampling (based on Gao and Long, SIGMOD 2023).

Vectors are assigned to the inverted list of their nearest centroid, randomly rotated and stored in column blocks.
Each query probes its nearest lists. After rotation, the distance over the leading columns estimates the full distance,
so a hypothesis test can prune a candidate before all its columns are read. Remaining candidates get exact distances.

Neither side is broadcast: both are packed into tiles of bounded size and joined by list. Long lists are salted into
parts first, so parallelism scales with the row count and not just the number of lists.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, collect_list, lit, xxhash64

from fleetfuel.llm.ragged import to_binary_array, bounds_from_sizes
from fleetfuel.llm.steps import run_and_checkpoint
from fleetfuel.scaling.ordering import top_per_group
from fleetfuel.scratch import materialize

_BLOCK_COLUMNS = 16
_TILE_SCHEMA = "list int, ids array<long>, radii array<double>, vectors binary"
_TILE_NUMBERS = 2**18
_TILES_PER_PART = 16
_QUERY_BATCH_SIZE = 128
_CALIBRATION_QUERIES = 400
_SAMPLES_PER_LIST = 32


@dataclass(frozen=True)
class IndexOptions:
    """``sample_rows`` and ``sample_bytes`` limit each training sample; ``centroid_bytes`` limits total centroid size.

    The number of lists is the square root of the row count. If one sample is too small to fit that many centroids, each
    coarse list is subdivided using its own sample. The probe count is calibrated to reach ``target_recall`` on the true
    ``neighbours`` of rows held out from the coarse fit.
    """

    sample_rows: int = 20_000
    sample_bytes: int = 128 * 2**20
    centroid_bytes: int = 128 * 2**20
    target_recall: float = 0.98
    neighbours: int = 10
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """The stored ``tiles`` of all inverted lists, plus the metadata needed to select and scan them."""

    tiles: DataFrame
    rotation: np.ndarray
    centroids: np.ndarray
    list_sizes: np.ndarray
    probes: int


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = col(vector_column).cast("array<double>")
    vectors = rows.select(
        col(id_column).cast("long").alias("id"), vector.alias("vector")
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf')) IS TRUE"
    return vectors.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _deduplicate_by_id(vectors: DataFrame, width: int) -> DataFrame:
    return (
        vectors.filter(f"size(vector) = {width}")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(1)[:, None] - 2 * left @ right.T + (right**2).sum(1)


def _batch_slices(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    labels = np.empty(len(vectors), np.int32)
    for row_slice in _batch_slices(len(vectors), 1024):
        labels[row_slice] = _squared_distances(vectors[row_slice], centroids).argmin(1)
    return labels


def _k_means(sample: np.ndarray, count: int) -> np.ndarray:
    centroids = sample[:count].copy()
    for _ in range(10):
        labels = _nearest_centroids(sample, centroids)
        sizes = np.bincount(labels, minlength=count)
        sums = np.column_stack(
            [np.bincount(labels, column, count) for column in sample.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _cluster_sample(sample: pa.Table) -> pa.Table:
    vectors = _to_matrix(
        sample.sort_by("draw")["vector"].combine_chunks(), len(sample["vector"][0])
    )
    centroids = _k_means(vectors, max(1, len(vectors) // _SAMPLES_PER_LIST))
    return pa.table({"list": sample["list"][:1], "centroids": [centroids.tobytes()]})


def _fit_fine_centroids(
    sampled: DataFrame, coarse: np.ndarray, sample_rows: int
) -> list[np.ndarray]:
    """Fit fine centroids for each coarse list on the executors, using up to ``sample_rows`` of its ``sampled`` vectors."""
    width = coarse.shape[1]
    assigned = _assign_lists(
        sampled.select("vector").distinct(), coarse, list(coarse[:, None])
    )
    assigned = materialize(
        assigned.withColumn("draw", xxhash64("vector")), "list-samples"
    )
    samples = top_per_group(assigned, ["list"], ["draw"], sample_rows).groupBy("list")
    fine_by_list = dict(
        samples.applyInArrow(_cluster_sample, "list int, centroids binary").collect()
    )
    return [
        np.frombuffer(fine_by_list.get(i, centroid.tobytes())).reshape(-1, width)
        for i, centroid in enumerate(coarse)
    ]


def _assign_lists(
    vectors: DataFrame, coarse: np.ndarray, fine: list[np.ndarray]
) -> DataFrame:
    """Add each vector's ``list``: the nearest fine centroid within its nearest coarse cluster."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(
        (coarse, fine, bounds_from_sizes(list(map(len, fine))))
    )

    @arrow_udf("int")
    def assign_list(batch: pa.Array) -> pa.Array:
        coarse_level, fine_level, offsets = centroids_bc.value
        matrix = _to_matrix(batch, coarse_level.shape[1])
        parents = _nearest_centroids(matrix, coarse_level)
        list_ids = np.empty_like(parents)
        for parent in np.unique(parents):
            list_ids[parents == parent] = offsets[parent] + _nearest_centroids(
                matrix[parents == parent], fine_level[parent]
            )
        return pa.array(list_ids)

    return vectors.withColumn("list", assign_list("vector"))


def _partition_top_k(
    queries: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the squared distances and list ids of each query's ``k`` nearest rows within one partition."""
    distances = np.empty((len(queries), 0))
    lists = np.empty((len(queries), 0), np.int32)
    for batch in batches:
        distances = np.hstack(
            [
                distances,
                _squared_distances(
                    queries, _to_matrix(batch["vector"], queries.shape[1])
                ),
            ]
        )
        lists = np.hstack([lists, np.tile(batch["list"].to_numpy(), (len(queries), 1))])
        nearest = np.argpartition(distances, min(k, distances.shape[1]) - 1)[:, :k]
        distances = np.take_along_axis(distances, nearest, 1)
        lists = np.take_along_axis(lists, nearest, 1)
    query_idx = np.arange(len(queries)).repeat(distances.shape[1])
    yield pa.record_batch(
        {"query": query_idx, "distance": distances.ravel(), "list": lists.ravel()}
    )


def _calibrate_probe_count(
    members: DataFrame,
    queries: np.ndarray,
    centroids: np.ndarray,
    options: IndexOptions,
) -> int:
    """Return the probe count that reaches the target recall for sampled query rows, against a brute-force search."""
    if not len(queries) or len(centroids) == 1:
        return len(centroids)
    k_with_self = options.neighbours + 1
    candidates = members.mapInArrow(
        partial(_partition_top_k, queries, k_with_self),
        "query long, distance double, list int",
    )
    nearest = top_per_group(
        candidates, ["query"], ["distance", "list"], k_with_self
    ).filter("rank_no > 1")
    probe_counts = []
    for query_idx, lists in (
        nearest.groupBy("query").agg(collect_list("list")).collect()
    ):
        [centroid_distances] = _squared_distances(queries[query_idx, None], centroids)
        probe_counts += [
            np.count_nonzero(centroid_distances <= centroid_distances[list_id])
            for list_id in lists
        ]
    return int(np.quantile(probe_counts, options.target_recall, method="higher"))


def _rotated_column_blocks(
    vectors: np.ndarray, rotation: np.ndarray
) -> list[np.ndarray]:
    return [
        vectors @ rotation[:, block]
        for block in _batch_slices(len(rotation), _BLOCK_COLUMNS)
    ]


def _rows_per_tile(width: int) -> int:
    return max(1, _TILE_NUMBERS // max(width, 64))


def _pack_tiles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, offsets, sizes = np.unique(
            batch["list"].to_numpy(), return_index=True, return_counts=True
        )
        for members in map(batch.slice, offsets, sizes):
            for row_slice in _batch_slices(len(members), _rows_per_tile(width)):
                tile = members[row_slice]
                yield pa.record_batch(
                    {
                        "list": tile["list"][:1],
                        "ids": [tile["id"].to_numpy()],
                        "radii": [tile["radius"].to_numpy()],
                        "vectors": [_to_matrix(tile["vector"], width).tobytes()],
                    }
                )


def _pack_tiles_with_blocks(
    rotation: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    width = len(rotation.value)
    for tile in _pack_tiles(width, batches):
        blocks = _rotated_column_blocks(
            np.frombuffer(tile["vectors"][0].as_py()).reshape(-1, width), rotation.value
        )
        yield tile.append_column(
            "blocks", pa.array([[block.tobytes() for block in blocks]])
        )


def _sort_by_list(members: DataFrame) -> DataFrame:
    """Range-partition and sort by list and id. Including the id spreads long lists across multiple tasks."""
    return members.repartitionByRange("list", "id").sortWithinPartitions("list", "id")


def _build_index(
    valid_vectors: DataFrame, width: int, total: int, options: IndexOptions
) -> VectorIndex:
    spark = valid_vectors.sparkSession
    vectors = run_and_checkpoint(
        spark, "vectors", lambda: _deduplicate_by_id(valid_vectors, width)
    )

    rng = np.random.default_rng(options.seed)
    sample_rows = min(options.sample_rows, options.sample_bytes // (8 * width))
    sampled = vectors.filter(
        f"pmod(xxhash64(id, {options.seed}), {total}) < {sample_rows}"
    )
    sampled = sampled.orderBy(xxhash64("id")).limit(sample_rows).toArrow()
    sample = rng.permutation(
        np.unique(_to_matrix(sampled["vector"].combine_chunks(), width), axis=0)
    )
    held_out, sample = np.split(sample, [min(_CALIBRATION_QUERIES, len(sample) // 4)])
    list_count = min(
        isqrt(total), total // _SAMPLES_PER_LIST, options.centroid_bytes // (8 * width)
    )
    coarse_count = min(list_count, (len(held_out) + len(sample)) // _SAMPLES_PER_LIST)
    coarse = (
        _k_means(sample, coarse_count) if coarse_count > 1 else np.zeros((1, width))
    )
    fine = list(coarse[:, None])
    if list_count >= 2 * len(coarse):
        sampled = vectors.filter(
            f"pmod(xxhash64(id, {options.seed + 1}), {total}) < {_SAMPLES_PER_LIST * list_count}"
        )
        fine = _fit_fine_centroids(sampled, coarse, sample_rows)
    centroids = np.concatenate(fine)
    rotation = np.linalg.qr(rng.standard_normal((width, width))).Q

    members = run_and_checkpoint(
        spark, "filed-vectors", lambda: _assign_lists(vectors, coarse, fine)
    )
    probes = _calibrate_probe_count(members, held_out, centroids, options)
    pack = partial(_pack_tiles_with_blocks, spark.sparkContext.broadcast(rotation))
    packed = _sort_by_list(members.withColumn("radius", lit(0.0))).mapInArrow(
        pack, f"{_TILE_SCHEMA}, blocks array<binary>"
    )
    tiles = run_and_checkpoint(spark, "vector-index", lambda: packed.drop("radii"))
    sizes = dict(tiles.groupBy("list").agg(F.sum(F.size("ids"))).collect())
    return VectorIndex(
        tiles,
        rotation,
        centroids,
        np.array([sizes.get(n, 0) for n in range(len(centroids))]),
        probes,
    )


def build_indexes(
    rows: DataFrame,
    options: IndexOptions = IndexOptions(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> list[VectorIndex]:
    """Index all valid rows, with one index per vector length, since distance is undefined across different lengths.

    Rows are excluded if the id is null, or the vector is null, all zeros, or contains a null or non-finite value. Ids
    are deduplicated per length, keeping the lexicographically smallest vector. Other columns are ignored, and empty
    input returns an empty list.
    """
    valid_vectors = _filter_valid_vectors(rows, id_column, vector_column)
    width_counts = sorted(valid_vectors.groupBy(F.size("vector")).count().collect())
    return [
        _build_index(valid_vectors, width, total, options)
        for width, total in width_counts
    ]


def early_abandon_thresholds(width: int, significance: float) -> np.ndarray:
    """Return a pruning threshold for each column block, as a fraction of the full squared distance.

    The cumulative fraction up to that block exceeds the threshold only with probability ``significance``. Under a
    random rotation, the fraction contributed by d of D columns follows a Beta(d/2, (D - d)/2) distribution.
    """
    # Writing the fraction as a squared sine makes the density smooth and easy to integrate numerically.
    angles = np.linspace(0, np.pi / 2, 8193)[1:-1]
    thresholds = []
    for n_scanned in range(_BLOCK_COLUMNS, width, _BLOCK_COLUMNS):
        log_density = (n_scanned - 1) * np.log(np.sin(angles)) + (
            width - n_scanned - 1
        ) * np.log(np.cos(angles))
        tail_mass = np.cumsum(np.exp(log_density - log_density.max())[::-1])[::-1]
        thresholds.append(
            np.sin(
                angles[tail_mass < significance * tail_mass[0]].min(initial=np.pi / 2)
            )
            ** 2
        )
    return np.array([*thresholds, 1.0])


@dataclass(frozen=True)
class Tile:
    """A batch of vectors and their ids, stored both in original form and as rotated column blocks."""

    ids: np.ndarray
    vectors: np.ndarray
    blocks: list[np.ndarray]

    @classmethod
    def unpack(
        cls, packed: pa.StructScalar, rotation: np.ndarray | None = None
    ) -> "Tile":
        """Deserialize a tile. Query tiles are serialized without blocks, so pass ``rotation`` to compute them."""
        ids = packed["ids"].values.to_numpy()

        def decode_matrix(data: pa.BinaryScalar) -> np.ndarray:
            return np.frombuffer(data.as_py()).reshape(len(ids), -1)

        vectors = decode_matrix(packed["vectors"])
        blocks = (
            list(map(decode_matrix, packed["blocks"]))
            if rotation is None
            else _rotated_column_blocks(vectors, rotation)
        )
        return cls(ids, vectors, blocks)

    def __getitem__(self, rows: slice | np.ndarray) -> "Tile":
        return Tile(
            self.ids[rows], self.vectors[rows], [block[rows] for block in self.blocks]
        )

    def contenders(self, k: int) -> "Tile":
        """Return the rows that could be among any query's ``k`` nearest neighbours.

        Ids are sorted and break ties, so only the first ``k`` duplicates of a vector are needed, plus one to allow for
        the excluded self-match.
        """
        count, width = self.vectors.shape
        codes = (
            to_binary_array(self.vectors.ravel(), width * np.arange(count + 1))
            .dictionary_encode()
            .indices.to_numpy()
        )
        order = np.argsort(codes, kind="stable")
        duplicate_rank = np.arange(count) - np.searchsorted(codes[order], codes[order])
        return self[np.sort(order[duplicate_rank <= k])]


def prune_candidate_pairs(
    queries: Tile, members: Tile, radii: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the (query, member) row indices that pass every block's early-abandon test against the query's radius."""
    # Add a floating-point tolerance so members exactly on the radius are not pruned.
    sq_radii = radii**2 * (1 + 1e-9) + 1e-12 * (queries.vectors**2).sum(1)
    partial_sq_dist = _squared_distances(queries.blocks[0], members.blocks[0])
    query_idx, member_idx = np.nonzero(
        (partial_sq_dist <= limits[0] * sq_radii[:, None])
        & (queries.ids[:, None] != members.ids)
    )
    partial_sq_dist = partial_sq_dist[query_idx, member_idx]
    for limit, query_block, member_block in zip(
        limits[1:], queries.blocks[1:], members.blocks[1:]
    ):
        diffs = query_block.take(query_idx, axis=0) - member_block.take(
            member_idx, axis=0
        )
        partial_sq_dist += np.einsum("ij,ij->i", diffs, diffs)
        keep_mask = partial_sq_dist <= limit * sq_radii[query_idx]
        query_idx = query_idx[keep_mask]
        member_idx = member_idx[keep_mask]
        partial_sq_dist = partial_sq_dist[keep_mask]
    return query_idx, member_idx


def _scan(
    queries: Tile, members: Tile, radii: np.ndarray, limits: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest members within its radius, tightening the radius to the running k-th distance."""
    query_idx, ids, distances = np.empty(0, np.intp), np.empty(0, np.int64), np.empty(0)
    radii = radii.copy()
    for row_slice in _batch_slices(
        len(members.ids), max(8, 2**14 // members.vectors.shape[1])
    ):
        batch = members[row_slice]
        q_idx, m_idx = prune_candidate_pairs(queries, batch, radii, limits)
        exact = np.sqrt(((queries.vectors[q_idx] - batch.vectors[m_idx]) ** 2).sum(1))
        query_idx, ids, distances = (
            np.append(query_idx, q_idx),
            np.append(ids, batch.ids[m_idx]),
            np.append(distances, exact),
        )
        order = np.lexsort((ids, distances, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_idx = order[rank == k - 1]
        radii[query_idx[kth_idx]] = distances[kth_idx]
        query_idx, ids, distances = (
            column[order[rank < k]] for column in (query_idx, ids, distances)
        )
    return pa.record_batch(
        {"query_id": queries.ids[query_idx], "vec_id": ids, "distance": distances}
    )


def _scan_tiles(
    rotation: Broadcast, limits: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for query_tile, index_tile in zip(batch["asking"], batch["stored"]):
            queries = Tile.unpack(query_tile, rotation.value)
            members = Tile.unpack(index_tile).contenders(k)
            radii = query_tile["radii"].values.to_numpy()
            for row_slice in _batch_slices(len(radii), _QUERY_BATCH_SIZE):
                yield _scan(queries[row_slice], members, radii[row_slice], limits, k)


def _select_probe_lists(
    centroids: np.ndarray, sizes: np.ndarray, probes: int, k: int, queries: np.ndarray
) -> pa.Array:
    """Return the lists to probe for each query, nearest first, omitting empty lists.

    Selects the nearest ``probes`` lists, plus more if needed to cover ``k`` rows other than the query's own.
    """
    lists = []
    for row_slice in _batch_slices(
        len(queries), max(1, _TILE_NUMBERS // len(centroids))
    ):
        order = _squared_distances(queries[row_slice], centroids).argsort()
        rows_before = np.cumsum(sizes[order], 1) - sizes[order]
        probe_mask = ((np.arange(len(sizes)) < probes) | (rows_before <= k)) & (
            sizes[order] > 0
        )
        lists.append(
            pa.ListArray.from_arrays(
                bounds_from_sizes(probe_mask.sum(1)), order[probe_mask].astype(np.int32)
            )
        )
    return pa.concat_arrays(lists)


def _join_query_tiles(index: VectorIndex, query_tiles: DataFrame) -> DataFrame:
    """Join each query tile to every index tile in its list, salting the join key with ``part``.

    Index tiles go on the right because a sort-merge join buffers that side's rows for each key, and each part is small.
    """
    rows_per_part = min(
        _TILES_PER_PART * _rows_per_tile(len(index.rotation)),
        2 * index.list_sizes.mean(),
    )
    counts = np.ceil(index.list_sizes / rows_per_part).astype(np.int32).clip(1)
    parts = query_tiles.sparkSession.createDataFrame(
        pa.table({"list": np.arange(len(counts), dtype="i4"), "parts": counts})
    )
    # Safe to broadcast: there is one row per centroid, and the centroid count is bounded.
    index_tiles, query_tiles = (
        side.join(broadcast(parts), "list") for side in (index.tiles, query_tiles)
    )
    index_tiles = index_tiles.selectExpr(
        "list", "int(pmod(xxhash64(ids[0]), parts)) AS part", "struct(*) AS stored"
    )
    return query_tiles.selectExpr("*", "explode(sequence(0, parts - 1)) AS part").join(
        index_tiles, ["list", "part"]
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    significance: float = 1e-3,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query: ``query_id``, ``rank``, ``vec_id``, ``distance``.

    Distances are Euclidean, computed in double precision on the original vectors. Ties go to the smaller id, and the
    row with the query's own id is excluded. Each test wrongly prunes a true neighbour with probability at most
    ``significance``. Queries are validated and deduplicated as in ``build_indexes``. Invalid queries, and those whose
    vector length differs from the index's, return no rows.
    """
    spark = queries.sparkSession
    width = len(index.rotation)
    sizes = index.list_sizes
    probes = index.probes
    centroids, rotation = map(
        spark.sparkContext.broadcast, (index.centroids, index.rotation)
    )
    scan = partial(
        _scan_tiles, rotation, early_abandon_thresholds(width, significance), k
    )

    @arrow_udf("array<int>")
    def get_probe_lists(batch: pa.Array) -> pa.Array:
        return _select_probe_lists(
            centroids.value, sizes, probes, k, _to_matrix(batch, width)
        )

    def scan_lists(query_df: DataFrame, lists_expr: str) -> DataFrame:
        query_list_pairs = query_df.selectExpr(
            "id", "vector", "radius", f"explode({lists_expr}) AS list"
        )
        query_tiles = _sort_by_list(query_list_pairs).mapInArrow(
            partial(_pack_tiles, width), _TILE_SCHEMA
        )
        query_tiles = materialize(
            query_tiles.selectExpr("list", "struct(*) AS asking"), "query-tiles"
        )
        return _join_query_tiles(index, query_tiles).mapInArrow(
            scan, "query_id long, vec_id long, distance double"
        )

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return top_per_group(candidates, ["query_id"], ["distance", "vec_id"], k)

    def run_search() -> DataFrame:
        query_df = _deduplicate_by_id(
            _filter_valid_vectors(queries, id_column, vector_column), width
        )
        query_df = materialize(
            query_df.withColumn("lists", get_probe_lists("vector")), "queries"
        )
        # Scan the nearest list first. Its k-th distance gives the remaining scans an initial pruning radius.
        first_pass = scan_lists(
            query_df.withColumn("radius", lit(np.inf)), "slice(lists, 1, 1)"
        )
        first_pass = materialize(select_top_k(first_pass), "home-neighbours")
        radii = first_pass.filter(f"rank_no = {k}").selectExpr(
            "query_id AS id", "distance AS radius"
        )
        second_pass = scan_lists(
            query_df.join(radii, "id", "left").fillna(np.inf, "radius"),
            "slice(lists, 2, size(lists))",
        )
        ranked = select_top_k(first_pass.drop("rank_no").unionByName(second_pass))
        return ranked.selectExpr("query_id", "rank_no AS rank", "vec_id", "distance")

    return run_and_checkpoint(spark, "neighbours", run_search)


def search_indexes(
    indexes: Sequence[VectorIndex], queries: DataFrame, **options
) -> DataFrame:
    """Run ``search`` for each query against the index that matches its vector length."""
    empty_df = queries.sparkSession.createDataFrame(
        [], "query_id long, rank int, vec_id long, distance double"
    ).limit(0)
    return reduce(
        DataFrame.union,
        (search(index, queries, **options) for index in indexes),
        empty_df,
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int = 10, **columns: str
) -> float:
    """Return the recall of ``search`` against an exhaustive scan, or 1 if there are no true neighbours."""
    approximate = search(index, queries, k, **columns)
    ground_truth = search(
        replace(index, probes=len(index.centroids)),
        queries,
        k,
        significance=0,
        **columns,
    )
    return 1 - ground_truth.join(
        approximate, ["query_id", "vec_id"], "left_anti"
    ).count() / max(ground_truth.count(), 1)
