"""Build a trie of conversation prefixes and measure how much text is saved by deduplicating them.

Conversations are sorted by their turn digests and split into size-bounded shards, regardless of prefix boundaries.
This avoids skew from a very common first turn or a heavily duplicated conversation. Each shard's trie is encoded as
balanced parentheses, so subtree metrics are differences of two ranks or prefix sums. Only the few nodes on a shard's
*spines*, the paths of its first and last conversation, can also occur in other shards; these are merged afterwards.
No text is shuffled.

Long conversations are also split into depth ranges called *bands*. A band's *stem* is the prefix of turns before it,
and bands with the same stem share a trie. The deeper tries are aggregated first. Their totals are propagated to the
bands above as metrics of individual conversations, which are then aggregated like any other metric.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, monotonically_increasing_id, struct

from fleetfuel.llm.conversations import DIGEST_BYTES, TurnColumns, turn_digest
from fleetfuel.llm.parentheses import BalancedParentheses
from fleetfuel.llm.ragged import (
    bounds_from_sizes,
    flatten_bytes,
    concat_ranges,
    chunk_by_size,
)
from fleetfuel.llm.steps import run_and_checkpoint
from fleetfuel.scaling.ordering import add_row_numbers

_METRIC_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *_METRIC_COLUMNS, "height")
_SHARD_NODE_SCHEMA = f"""{", ".join(f"{name} long" for name in _NODE_COLUMNS)}, shard long, length long, ends array<long>,
    spine binary, parent_spine binary, on_last_path boolean, is_leaf boolean"""
_PATH_AGG = "sort_array(collect_list(step)) AS path"
_PATH_FIELDS = ("path.digest AS digests", "path.length AS lengths")
_DESCENDANT_METRIC_COLUMNS = (
    "children_below",
    "leaves_below",
    "saved_below",
    "turns_below",
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix.

    Attributes:
        nodes: One row per node, keyed by its minimum member ``conv_id`` and its ``depth``. Each row has
            ``parent_conv_id`` (null at the root), the member count ``n_convs`` and ``n_children``. The subtree metrics
            include the node itself: ``n_leaves``, ``height`` (0 for a leaf) and ``saved_tokens``, the sum over nodes of
            the last turn's length in code points times ``n_convs - 1``.
        endings: The ids (``ends``) of the conversations that end at each node, by ``conv_id`` and ``depth``. Long
            lists span several rows; the ids are ascending when the rows are ordered by ``part_no``.
    """

    nodes: DataFrame
    endings: DataFrame


def _common_prefix_lengths(digests: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the number of leading turns that each conversation shares with the previous one."""
    lengths = np.diff(bounds)
    min_lengths = np.minimum(lengths[:-1], lengths[1:])
    mismatches = np.flatnonzero(
        (
            digests[concat_ranges(bounds[:-2], min_lengths)]
            != digests[concat_ranges(bounds[1:-1], min_lengths)]
        ).any(1)
    )
    starts = bounds_from_sizes(min_lengths)
    first_mismatch = np.append(mismatches, starts[-1])[
        np.searchsorted(mismatches, starts[:-1])
    ]
    return np.append(0, np.minimum(first_mismatch - starts[:-1], min_lengths))


def _encode_parentheses(lengths: np.ndarray, prefix_lengths: np.ndarray) -> np.ndarray:
    """Encode sorted paths as parentheses: each opens its new turns, then closes those not shared with the next."""
    n_opens = lengths - prefix_lengths
    n_closes = lengths - np.append(prefix_lengths[1:], 0)
    inner_bits = np.tile([True, False], len(lengths)).repeat(
        np.column_stack([n_opens, n_closes]).ravel()
    )
    return np.concatenate([[True], inner_bits, [False]])


def _parent_indices(depth: np.ndarray) -> np.ndarray:
    """Return the parent index of each non-root node in preorder: the closest preceding node one level up."""
    n_nodes = len(depth)
    keys = depth * n_nodes + np.arange(n_nodes)
    sorted_keys = np.sort(keys)
    return sorted_keys[np.searchsorted(sorted_keys, keys[1:] - n_nodes) - 1] % n_nodes


def _prefix_keys(stem: bytes, digests: np.ndarray) -> list[bytes]:
    """Return a hash key for each prefix of a path, starting with the empty one. Keys are stable across shards."""
    hasher = hashlib.sha256(stem)
    keys = [hasher.digest()]
    for digest in digests:
        hasher.update(digest)
        keys.append(hasher.digest())
    return keys


def _build_shard_nodes(shard: pa.RecordBatch, band_turns: int) -> pa.RecordBatch:
    """Build the trie nodes, with shard-local metrics, for one shard of sorted paths that share a stem."""
    conv_ids = shard["conv_id"].to_numpy()
    lengths = shard["digests"].value_lengths().to_numpy()
    bounds = bounds_from_sizes(lengths)
    digests = flatten_bytes(shard["digests"].flatten())[0].reshape(-1, DIGEST_BYTES)
    prefix_lengths = _common_prefix_lengths(digests, bounds)
    bits = _encode_parentheses(lengths, prefix_lengths)

    tree = BalancedParentheses(bits)
    opens = np.flatnonzero(bits)
    closes = tree.find_close(opens)
    depth = tree.depth(opens)
    n_nodes = len(opens)
    subtree_stop = tree.nodes_before(closes)
    # A conversation sorts before those that extend it, so it ends at the most recently opened node.
    ending_bounds = np.searchsorted(
        np.cumsum(lengths - prefix_lengths), np.arange(n_nodes + 1)
    )
    member_start = ending_bounds[:-1]
    member_stop = ending_bounds[subtree_stop]
    text_length = np.append(
        0,
        shard["lengths"]
        .flatten()
        .to_numpy()[
            concat_ranges(bounds[:-1] + prefix_lengths, lengths - prefix_lengths)
        ],
    )
    cumulative_savings = bounds_from_sizes(
        (member_stop - member_start - 1) * text_length
    )

    def reduce_members(reducer: np.ufunc, name: str) -> np.ndarray:
        return reducer.reduceat(
            np.append(shard[name], 0),
            np.column_stack([member_start, member_stop]).ravel(),
        )[::2]

    def sum_members(name: str, stop: np.ndarray = member_stop) -> np.ndarray:
        prefix_sums = bounds_from_sizes(shard[name].to_numpy())
        return prefix_sums[stop] - prefix_sums[member_start]

    min_conv_id = reduce_members(np.minimum, "conv_id")
    spine = np.full(n_nodes, None, object)
    on_last_path = member_stop == len(conv_ids)
    for path_mask, row_index in (
        (member_start == 0, 0),
        (on_last_path, len(conv_ids) - 1),
    ):
        keys = _prefix_keys(
            shard["stem"][0].as_py(), digests[bounds[row_index] : bounds[row_index + 1]]
        )
        spine[path_mask] = np.array(keys, object)
    parents = _parent_indices(depth)
    spine = pa.array(spine, pa.binary())
    nullable_parents = pa.array(np.append(0, parents), mask=depth == 0)
    return pa.record_batch(
        {
            "conv_id": min_conv_id,
            "depth": depth + shard["top"][0].as_py(),
            "parent_conv_id": pa.array(min_conv_id).take(nullable_parents),
            "n_convs": member_stop - member_start,
            "n_children": np.bincount(parents, minlength=n_nodes)
            + sum_members("children_below", ending_bounds[1:]),
            "n_leaves": tree.leaves_before(closes)
            - tree.leaves_before(opens)
            + sum_members("leaves_below"),
            "saved_tokens": cumulative_savings[subtree_stop]
            - cumulative_savings[:-1]
            + sum_members("saved_below"),
            "height": tree.height(opens, closes)
            + reduce_members(np.maximum, "turns_below"),
            "shard": np.full(n_nodes, shard["place"][0].as_py()),
            "length": text_length,
            "ends": pa.ListArray.from_arrays(
                ending_bounds, conv_ids, mask=pa.array(depth == band_turns)
            ),
            "spine": spine,
            "parent_spine": spine.take(nullable_parents),
            "on_last_path": on_last_path,
            "is_leaf": closes == opens + 1,
        }
    )


def _encode_shards(
    shard_turns: int, band_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in pairwise(
            [0, *pc.run_end_encode(batch["stem"]).run_ends.to_pylist()]
        ):
            paths = batch[start:stop]
            for chunk in chunk_by_size(
                paths["digests"].value_lengths().to_numpy() + 1, shard_turns
            ):
                yield _build_shard_nodes(paths[chunk], band_turns)


def _build_full_paths(steps: DataFrame) -> DataFrame:
    """Collect each conversation's turns into one path from the root, as ``digests`` and ``lengths`` arrays."""
    paths = steps.groupBy("conv_id").agg(F.expr(_PATH_AGG))
    return paths.selectExpr("conv_id", "bigint(0) AS top", *_PATH_FIELDS, "X'' AS stem")


def _build_banded_paths(
    steps: DataFrame, turn_counts: DataFrame, band_turns: int
) -> DataFrame:
    """Build a path per conversation and band, starting at depth ``top``. The last band is always partial or empty."""
    steps = add_row_numbers(steps, ["conv_id"], ["step"], "number").selectExpr(
        "conv_id", "step", "number - 1 AS turns"
    )
    steps = steps.unionByName(turn_counts, allowMissingColumns=True)
    bands = steps.groupBy(
        "conv_id", F.expr(f"turns - turns % {band_turns}").alias("top")
    ).agg(F.expr(_PATH_AGG))
    return bands.selectExpr("conv_id", "top", *_PATH_FIELDS)


def _with_prefix_keys(bands: DataFrame) -> DataFrame:
    """Add ``stem``, a hash of the preceding turns. Band hashes include depth, so their XOR is order-sensitive."""
    band_hashes = bands.selectExpr(
        "conv_id", "top", "sha2(to_json(struct(top, digests)), 256) AS own"
    )
    preceding_window = "OVER (PARTITION BY conv_id ORDER BY top ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    xor_exprs = (
        f"bit_xor(bigint(conv(substr(own, {start}, 15), 16, 10))) {preceding_window}"
        for start in range(1, 60, 15)
    )
    stem_expr = f"if(top = 0, X'', unhex(sha2(concat_ws(',', {', '.join(xor_exprs)}), 256))) AS stem"
    return bands.join(
        band_hashes.selectExpr("conv_id", "top", stem_expr), ["conv_id", "top"]
    )


def _with_descendant_metrics(bands: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the metrics of deeper bands to each band. A subtrie's totals are attributed only to its minimum member."""
    metrics = bands.selectExpr("conv_id", "top", "size(lengths) AS turns")
    metrics = metrics.join(
        roots.withColumnRenamed("depth", "top"), ["conv_id", "top"], "left"
    )
    bottom_up_spec = "PARTITION BY conv_id ORDER BY top DESC"
    descendant_window = (
        f"OVER ({bottom_up_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    metrics = metrics.selectExpr(
        "conv_id",
        "top",
        f"lag(n_children) OVER ({bottom_up_spec}) AS children_below",
        f"sum(n_leaves - 1) {descendant_window} AS leaves_below",
        f"sum(saved_tokens) {descendant_window} AS saved_below",
        f"sum(turns) {descendant_window} AS turns_below",
    )
    return bands.join(metrics, ["conv_id", "top"])


def _spine_partial_metrics(spines: DataFrame) -> DataFrame:
    """Return the spine nodes with their global ``conv_id`` and partial metrics that can be summed across shards.

    A node counts as a child, and its text as retained, only in the first shard that contains it. It counts as a leaf
    only in the last, since conversations that extend it sort after those that end at it.
    """
    shard_ranges = spines.groupBy("spine").agg(
        F.min("shard").alias("first_shard"),
        F.max("shard").alias("last_shard"),
        F.min("conv_id").alias("smallest"),
    )
    subtree_window = "OVER (PARTITION BY shard ORDER BY depth DESC)"
    is_duplicate = "shard > first_shard"
    last_leaf_continues = (
        f"max(int(on_last_path AND is_leaf AND shard < last_shard)) {subtree_window}"
    )
    adjustments = {
        "conv_id": "smallest",
        "n_children": f"n_children - int({is_duplicate} AND count_if({is_duplicate}) {subtree_window} > 1)",
        "n_leaves": f"n_leaves - if(on_last_path, {last_leaf_continues}, 0)",
        "saved_tokens": f"saved_tokens + if({is_duplicate}, sum(if({is_duplicate}, length, 0)) {subtree_window}, 0)",
    }
    return spines.join(shard_ranges, "spine").withColumns(
        {name: F.expr(expr) for name, expr in adjustments.items()}
    )


def _build_tries(paths: DataFrame, shard_turns: int, band_turns: int) -> PrefixTrie:
    """Build one trie per distinct stem. Only the roots have a null parent."""
    spark = paths.sparkSession
    descendant_metrics = {
        name: F.expr(f"coalesce({name}, 0)" if name in paths.columns else "0")
        for name in _DESCENDANT_METRIC_COLUMNS
    }
    paths = paths.withColumns(descendant_metrics).orderBy("stem", "digests", "conv_id")
    paths = paths.withColumn("place", monotonically_increasing_id())
    encode = partial(_encode_shards, shard_turns, band_turns)
    shard_nodes = run_and_checkpoint(
        spark, "shard-tries", lambda: paths.mapInArrow(encode, _SHARD_NODE_SCHEMA)
    )
    spine_partials = run_and_checkpoint(
        spark,
        "spines",
        lambda: _spine_partial_metrics(shard_nodes.filter("spine IS NOT NULL")),
    )
    non_spine_nodes = shard_nodes.filter("spine IS NULL")

    totals = (F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    merged = spine_partials.groupBy("conv_id", "depth", "parent_spine")
    merged = merged.agg(
        *totals, F.max("height").alias("height"), F.min("shard").alias("shard")
    )
    nodes = non_spine_nodes.unionByName(merged, allowMissingColumns=True)
    # Include the shard in the join key to avoid skew from the root's many children.
    parents = spine_partials.selectExpr(
        "shard", "spine AS parent_spine", "conv_id AS parent_conv_id"
    )
    spine_children = nodes.drop("parent_conv_id").join(
        parents, ["shard", "parent_spine"]
    )
    endings = non_spine_nodes.unionByName(
        spine_partials, allowMissingColumns=True
    ).filter("size(ends) > 0")
    return PrefixTrie(
        nodes.filter("parent_spine IS NULL")
        .select(*_NODE_COLUMNS)
        .union(spine_children.select(*_NODE_COLUMNS)),
        endings.selectExpr("conv_id", "depth", "shard AS part_no", "ends"),
    )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    columns: TurnColumns = TurnColumns(),
    shard_turns: int = 2**17,
    band_turns: int = 2**12,
) -> PrefixTrie:
    """Build the prefix trie of the conversations in ``turns``. Those in ``conversations`` count even if empty.

    Turns are ordered by turn number (nulls first), with ties broken by role and then digest. Two turns are equal if
    their role and full text match, treating null as empty. Duplicate rows count as separate turns; rows without a
    conversation id and extra columns are ignored. If there are no conversations, the trie is empty and has no root.

    At most ``band_turns`` turns of a conversation are collected into one row, each as a digest and a few numbers. A
    shard holds at most ``shard_turns`` turns, or a single larger band. Neither limit affects the result.
    """
    spark = turns.sparkSession
    build_tries = partial(_build_tries, shard_turns=shard_turns, band_turns=band_turns)
    step = struct(
        "turn",
        "role",
        turn_digest().alias("digest"),
        length("text").cast("long").alias("length"),
    )
    steps = columns.turns(turns).select("conv_id", step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(columns.ids(conversations), allowMissingColumns=True)
    turn_counts = columns.ids(turns).groupBy("conv_id").agg(count("*").alias("turns"))
    long_convs = run_and_checkpoint(
        spark,
        "long-conversations",
        lambda: turn_counts.filter(f"turns >= {band_turns}"),
    )
    if long_convs.isEmpty():
        return build_tries(_build_full_paths(steps))

    long_steps = steps.filter("step IS NOT NULL").join(
        long_convs, "conv_id", "left_semi"
    )
    bands = _with_prefix_keys(
        run_and_checkpoint(
            spark,
            "bands",
            lambda: _build_banded_paths(long_steps, long_convs, band_turns),
        )
    )
    subtrie_roots = build_tries(bands.filter("top > 0")).nodes.filter(
        "parent_conv_id IS NULL"
    )
    short_paths = _build_full_paths(steps.join(long_convs, "conv_id", "left_anti"))
    forest = build_tries(
        short_paths.unionByName(
            _with_descendant_metrics(bands, subtrie_roots), allowMissingColumns=True
        )
    )
    # A subtrie's root duplicates a node in the band above and only contributes the conversations that end there.
    return PrefixTrie(
        forest.nodes.filter("depth = 0 OR parent_conv_id IS NOT NULL"), forest.endings
    )
