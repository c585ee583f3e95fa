"""Near-duplicate document detection using bottom-k MinHash sketches.

A sketch is the k smallest values of one hash function over a document's word shingles. Inverted lists of these
values generate candidate pairs, which are filtered by a union-sketch similarity estimate and verified on the full sets.

Only the connected components are needed, not every edge. Each list's members are therefore first compared with one
leader, which connects a group of any size in linear time. After that, only members in different components are paired.
For long lists, such as those of pages sharing a template, exact bounds on the full shingle sets prune the candidates.
"""

from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, xxhash64

from fleetfuel.llm.steps import run_and_checkpoint
from fleetfuel.llm.texts import annotate, shingle_sets, sanitize_text
from fleetfuel.scaling.components import connected_components
from fleetfuel.scaling.ordering import first_per_key
from fleetfuel.scratch import materialize

# Members of longer lists are reindexed by their full shingle sets before candidate pairs are generated.
_LONG_LIST_THRESHOLD = 16
_MAX_OUTLIERS = 64
_PARITY_WORDS = 16
# Longer lists are split into blocks for pairing, so no single task has to hold or scan an entire list.
_LIST_BLOCK_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their shingle sets have a Jaccard similarity of at least ``percent``.

    ``miss_chance`` bounds the sketches' false negative probability for a pair exactly at that threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-6

    @property
    def least_matches(self) -> int:
        """Minimum number of values in a full union sketch that both documents must share, from a binomial tail bound."""
        size = self.sketch_size
        threshold = self.percent / 100
        cdf = accumulate(
            comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size)
        )
        return max(1, sum(probability <= self.miss_chance for probability in cdf))

    def matches_needed(self, sketch_length: str) -> str:
        """Return a SQL expression that scales ``least_matches`` to the length of a possibly partial sketch."""
        return f"int(({sketch_length} * {self.least_matches} + {self.sketch_size - 1}) div {self.sketch_size})"

    def is_reached(self, common: str, size: str, other_size: str) -> str:
        """Return a SQL predicate for whether sets of these sizes sharing ``common`` shingles meet the threshold."""
        return f"{100 + self.percent} * {common} >= {self.percent} * ({size} + {other_size})"


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> dict:
    sets = list(shingle_sets(texts, similarity.shingle_words))
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "sketch": [shingles[: similarity.sketch_size] for shingles in sets],
    }


def _compute_shingles_and_parity(width: int, texts: pa.Array) -> dict:
    """Return each text's full shingle set and a bitmap of its per-bin count parities.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    sets = list(shingle_sets(texts, width))
    n_bins = 64 * _PARITY_WORDS
    parity_bits = (
        np.bincount(shingles % n_bins, minlength=n_bins) % 2 for shingles in sets
    )
    return {
        "sketch": sets,
        "parity": [np.packbits(bits).view(np.int64) for bits in parity_bits],
    }


def _count_common_shingles(width: int, texts: pa.Array, other_texts: pa.Array) -> dict:
    encoded = pa.concat_arrays([texts, other_texts]).dictionary_encode()
    sets = list(shingle_sets(encoded.dictionary, width))
    pairs = encoded.indices.to_numpy().reshape(2, -1).T
    return {
        "common": [
            len(np.intersect1d(sets[left], sets[right], assume_unique=True))
            for left, right in pairs
        ]
    }


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct shingle set, with a representative document. Duplicates are combined map-side.

    Frequent sets get lower node ids so they win ties for list leader, as they tend to be the source of edited copies.
    """
    node_expr = (
        "monotonically_increasing_id() - shiftleft(bigint(log2(copies)), 56) AS node"
    )
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            expr("count(*) AS copies"),
            expr("min(doc_id) AS lowest_id"),
            expr("min(struct(doc_id, text_hash, n_shingles, sketch)) AS one"),
        )
        .selectExpr(node_expr, "digest", "lowest_id", "one.*")
    )


def _select_index_values(sets: DataFrame, min_matches_expr: str) -> DataFrame:
    """Select each sketch's rarest values, enough that sketches with the minimum overlap share an indexed value.

    As a result, boilerplate is indexed only for documents with little other content. Unique values are never indexed.
    """
    sketch_values = sets.selectExpr(
        "node", "size(sketch) AS length", "explode(sketch) AS value"
    )
    shared_values = materialize(
        sketch_values.groupBy("value").count().filter("count > 1"), "shared-values"
    )
    return (
        sketch_values.join(shared_values, "value")
        .groupBy("node", "length")
        .agg(expr("sort_array(collect_list(struct(count, value))) AS shared"))
        .selectExpr("*", f"size(shared) - {min_matches_expr} + 1 AS indexed")
        .filter("indexed > 0")
        .selectExpr(
            "node",
            "length - size(shared) AS unshared",
            "slice(shared.value, 1, indexed) AS values",
        )
    )


def _build_inverted_lists(indexed: DataFrame) -> DataFrame:
    """Return the members of lists of size 2 or more, with each list's ``leader``: the one with fewest unique values."""
    members = indexed.selectExpr("node", "unshared", "explode(values) AS value")
    lists = members.groupBy("value").agg(
        expr("min(struct(unshared, node)).node AS leader"), expr("count(*) AS n")
    )
    return members.join(
        materialize(lists.filter("n > 1").drop("n"), "leaders"), "value"
    ).drop("unshared")


def _with_texts(sets: DataFrame, texts: DataFrame) -> DataFrame:
    keyed_sets = sets.selectExpr(
        "struct(doc_id, text_hash) AS row", "node", "n_shingles", "sketch"
    )
    joined = texts.selectExpr("struct(doc_id, text_hash) AS row", "text").join(
        keyed_sets, "row"
    )
    return joined.drop("row").dropDuplicates(["node"])


def _links(
    pairs: DataFrame, listed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``node``, ``other``) pairs that pass both the union-sketch estimate and the exact Jaccard check."""
    union_sketch = f"slice(sort_array(array_union(sketch, other_sketch)), 1, {similarity.sketch_size})"
    candidates = (
        pairs.join(listed.select("node", "n_shingles", "sketch"), "node")
        .join(
            listed.selectExpr(
                "node AS other", "n_shingles AS other_size", "sketch AS other_sketch"
            ),
            "other",
        )
        .filter(
            similarity.is_reached(
                "least(n_shingles, other_size)", "n_shingles", "other_size"
            )
        )
        .filter(f"""exists(array({union_sketch}), sample ->
                size(array_intersect(sample, array_intersect(sketch, other_sketch)))
                >= {similarity.matches_needed("size(sample)")})""")
        .join(listed.selectExpr("node AS other", "text AS other_text"), "other")
        .join(listed.select("node", "text"), "node")
    )
    count_common = partial(_count_common_shingles, similarity.shingle_words)
    overlaps = annotate(
        candidates,
        [col("text"), col("other_text")],
        "common long",
        lambda: count_common,
    )
    edges = overlaps.filter(similarity.is_reached("common", "n_shingles", "other_size"))
    return materialize(edges.select("node", "other"), "links")


def _filter_multi_component_lists(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of lists spanning multiple components. ``in_main`` flags the list's largest ``component``."""
    members = members.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    multi_component_lists = (
        members.groupBy("value", "component")
        .count()
        .groupBy("value")
        .agg(
            expr("max(struct(count, component)) AS main"),
            expr("sum(count) AS n_members"),
        )
        .filter("n_members > main.count")
    )
    unresolved = members.join(
        materialize(multi_component_lists, "mixed-lists"), "value"
    ).selectExpr(
        "* EXCEPT (main)",
        "component = main.component AS in_main",
        "main.count AS n_main",
    )
    return materialize(unresolved, "unsettled")


def _short_list_candidate_pairs(members: DataFrame) -> DataFrame:
    """Return cross-component pairs within each list. Each member has at most ``_LONG_LIST_THRESHOLD`` pairs per list."""
    others = members.selectExpr(
        "value", "node AS other", "component AS other_component"
    )
    return (
        members.join(others, "value")
        .filter("component < other_component")
        .select("node", "other")
        .distinct()
    )


def _build_prefix_filter_index(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build a prefix-filter index of each text's rarest shingles, with no false negatives (Xiao et al., WWW 2008).

    ``reach`` is an upper bound on a member's overlap with any other member whose first shared list is this one.
    """
    compute_shingles = partial(_compute_shingles_and_parity, similarity.shingle_words)
    full_sets = annotate(
        docs,
        [col("text")],
        "sketch array<long>, parity array<long>",
        lambda: compute_shingles,
    )
    full_sets = materialize(
        full_sets.selectExpr("* EXCEPT (text)", "bigint(size(sketch)) AS n_shingles"),
        "whole-sets",
    )
    indexed = _select_index_values(
        full_sets, f"int(({similarity.percent}L * length + 99) div 100)"
    )
    return (
        materialize(indexed.join(full_sets.drop("sketch"), "node"), "indexed-shingles")
        .selectExpr("*", "posexplode(values) AS (place, value)")
        .withColumns(
            {
                "reach": expr("n_shingles - unshared - place"),
                "previous": expr("get(values, place - 1)"),
            }
        )
        .drop("values", "unshared", "place")
    )


def _wants_leaders(members: DataFrame, similarity: SimilarityConfig) -> bool:
    """Return whether any list has enough probe-side members outside its largest component to indicate a poor leader."""
    outliers = members.filter(
        f"NOT in_main AND {similarity.is_reached('reach', 'n_shingles', 'n_shingles')}"
    )
    return (
        not outliers.groupBy("value")
        .count()
        .filter(f"count > {_MAX_OUTLIERS}")
        .isEmpty()
    )


def _long_list_candidate_pairs(
    members: DataFrame, similarity: SimilarityConfig, leaders_only: bool
) -> DataFrame:
    """Return cross-component pairs within each list whose ``reach`` and parity bounds allow a match.

    The smaller set of a pair is the probe side, and probes only if its ``reach`` could match a set of its own size.
    Pairs within a list's largest component are skipped, as are pairs that share their previous list.
    """
    members = members.selectExpr(
        "value",
        "in_main",
        f"(n_main - 1) div {_LIST_BLOCK_SIZE} + 1 AS main_blocks",
        f"(n_members - n_main - 1) div {_LIST_BLOCK_SIZE} + 1 AS side_blocks",
        "struct(node, component, n_shingles, reach, parity, previous) AS member",
    )
    index_side = members.selectExpr(
        "value",
        "if(in_main, side_blocks, 0) + pmod(xxhash64(member.node), if(in_main, main_blocks, side_blocks)) AS block",
        "member AS b",
    )
    probe_side = members.filter(
        similarity.is_reached("member.reach", "member.n_shingles", "member.n_shingles")
    )
    if leaders_only:
        leader_order = [expr("member.n_shingles - 2 * member.reach"), "member.node"]
        probe_side = first_per_key(probe_side, ["value"], leader_order)
    probe_side = probe_side.selectExpr(
        "value",
        "explode(sequence(0, side_blocks + if(in_main, 0, main_blocks) - 1)) AS block",
        "member AS a",
    )
    hamming_distance = " + ".join(
        f"bit_count(a.parity[{word}] ^ b.parity[{word}])"
        for word in range(_PARITY_WORDS)
    )
    max_overlap = f"least(a.reach, b.reach, (a.n_shingles + b.n_shingles - ({hamming_distance})) div 2)"
    return (
        probe_side.join(index_side, ["value", "block"])
        .filter(
            "a.component != b.component AND (a.n_shingles, a.node) < (b.n_shingles, b.node)"
        )
        .filter("(a.previous = b.previous) IS NOT TRUE")
        .filter(similarity.is_reached(max_overlap, "a.n_shingles", "b.n_shingles"))
        .selectExpr("a.node AS node", "b.node AS other")
        .distinct()
    )


def _find_set_components(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one match."""
    indexed = materialize(
        _select_index_values(sets, similarity.matches_needed("length")),
        "indexed-values",
    )
    members = materialize(_build_inverted_lists(indexed), "lists")
    candidate_sets = materialize(
        _with_texts(sets.join(members, "node", "left_semi"), texts), "listed-sets"
    )
    non_leaders = members.filter("node != leader")
    leader_pairs = non_leaders.selectExpr("node", "leader AS other").distinct()
    components = connected_components(_links(leader_pairs, candidate_sets, similarity))

    def merge_components(existing: DataFrame, pairs: DataFrame) -> DataFrame:
        return connected_components(
            _links(pairs, candidate_sets, similarity).union(
                existing.select("node", "component")
            )
        )

    unresolved = _filter_multi_component_lists(non_leaders, components)
    is_long = col("n_members") > _LONG_LIST_THRESHOLD
    long_list_members = candidate_sets.select("node", "text").join(
        unresolved.filter(is_long), "node", "left_semi"
    )
    long_list_members = _build_prefix_filter_index(long_list_members, similarity)
    unresolved_long = _filter_multi_component_lists(long_list_members, components)
    # This pass is only an optimization: the final pass finds the same components with or without it.
    if _wants_leaders(unresolved_long, similarity):
        components = merge_components(
            components,
            _long_list_candidate_pairs(unresolved_long, similarity, leaders_only=True),
        )
        unresolved_long = _filter_multi_component_lists(long_list_members, components)
    long_list_pairs = _long_list_candidate_pairs(
        unresolved_long, similarity, leaders_only=False
    )
    return merge_components(
        components,
        _short_list_candidate_pairs(unresolved.filter(~is_long)).union(long_list_pairs),
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return the ``near_duplicate_groups`` output plus ``text_hash`` and ``component`` to disambiguate duplicate ids."""
    texts = docs.select(
        col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    sketch_fn = partial(_compute_sketches, similarity)
    schema = "n_shingles long, digest binary, sketch array<long>"
    sketches = materialize(
        annotate(texts, [col("text")], schema, lambda: sketch_fn).drop("text"),
        "sketches",
    )
    sets = materialize(_deduplicate_shingle_sets(sketches), "sets")
    grouped = sets.join(_find_set_components(sets, texts, similarity), "node", "left")
    grouped = grouped.selectExpr(
        "digest", "lowest_id", "coalesce(component, node) AS component"
    )
    grouped = materialize(grouped, "grouped-sets")
    component_ids = materialize(
        grouped.groupBy("component").agg(expr("min(lowest_id) AS name")), "group-names"
    )
    return sketches.join(
        grouped.join(component_ids, "component"), "digest", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(name, doc_id) AS component_id",
        "(doc_id = component_id) IS TRUE AS kept",
        "text_hash",
        "component",
    )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicates into connected components. Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width forms a single
    shingle. Shingles are compared by their 64-bit hashes. ``component_id`` is the smallest id in the group, and
    ``kept`` flags the document with that id.

    The output has one row per input row, including duplicate rows and ids; each is matched on its own text. Null or
    blank texts match nothing. A row with a null id can connect other rows but is never kept. Texts are never
    truncated, other columns are ignored, and empty input returns an empty DataFrame.
    """

    def compute_groups() -> DataFrame:
        return _assign_duplicate_groups(docs, similarity, id_column, text_column).drop(
            "text_hash", "component"
        )

    return run_and_checkpoint(docs.sparkSession, "near-duplicates", compute_groups)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per near-duplicate group, keeping the smallest id and all columns.

    Ties on id within a group are broken by text hash, then by the other columns. Dissimilar texts that share an id
    belong to different groups and are deduplicated independently. Blank texts are kept, once per id.
    Rows with a null id are dropped.
    """

    def select_representatives() -> DataFrame:
        retained = _assign_duplicate_groups(
            docs, similarity, id_column, text_column
        ).filter("kept")
        return (
            retained.groupBy("doc_id", "component")
            .agg(F.min("text_hash").alias("text_hash"))
            .drop("component")
        )

    join_keys = {
        "doc_id": col(id_column),
        "text_hash": xxhash64(sanitize_text(text_column)),
    }
    keyed = docs.select(
        *(column.alias(name) for name, column in join_keys.items()),
        struct("*").alias("row"),
    )
    matched = keyed.join(
        run_and_checkpoint(docs.sparkSession, "keepers", select_representatives),
        list(join_keys),
        "left_semi",
    )
    return first_per_key(
        matched, list(join_keys), [col("row").dropFields(text_column).cast("string")]
    ).select("row.*")
