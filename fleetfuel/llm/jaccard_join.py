"""Exact Jaccard similarity join of documents on their word n-grams, using tries.

Identical sets are deduplicated, and sets with too many unique n-grams to reach the threshold are pruned. The rest are
sorted by a global token order, rarest n-gram first, and partitioned into size-bounded tries that co-locate similar
sets. Each trie is self-joined, then probed by the sets from other tries whose prefixes could overlap with one of its
own (see ``set_trie``). No approximation is used, so there are no false negatives.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from fleetfuel.llm.ragged import bounds_from_sizes
from fleetfuel.llm.set_trie import OrderedSets, SetTrie
from fleetfuel.llm.sorted_groups import Batches, map_sorted_groups
from fleetfuel.llm.steps import run_and_checkpoint
from fleetfuel.llm.texts import annotate, shingle_sets, sanitize_text
from fleetfuel.scaling.components import connected_components, find_component_roots
from fleetfuel.scaling.ordering import sort_into_slices
from fleetfuel.scratch import materialize

_MAX_BATCH_SIZE = 128
# Each set counts as at least 2**8 tokens toward its trie's capacity.
_MIN_SET_BITS = 8


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings: documents match if their ``gram_words``-word n-gram sets are at least ``percent`` similar.

    A trie holds at most ``2**trie_bits`` tokens, or one larger set. This bounds task memory without affecting results.
    """

    gram_words: int = 5
    percent: int = 80
    trie_bits: int = 17

    def __post_init__(self):
        if self.gram_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "an n-gram needs a word, and the similarity must lie between 1 and 100 percent"
            )

    def could_link(self, max_overlap: str) -> str:
        """Return a SQL predicate for whether a set of ``n_shingles`` can reach the threshold given ``max_overlap``."""
        return f"100 * ({max_overlap}) >= {self.percent} * n_shingles"


@dataclass(frozen=True)
class SimilarPairs:
    """The full join result, without expanding exact duplicates into pairs.

    Attributes:
        members: ``doc_id``, ``n_shingles``, ``class_id`` (the smallest id among documents with an identical set) and
            ``n_links`` (the number of other matching documents, including exact duplicates).
        links: One row per pair of matching sets: ``class_id`` <= ``other_class_id``, ``n_common`` and ``jaccard``.
    """

    members: DataFrame
    links: DataFrame


def _compute_signatures(join: JaccardJoin, texts: pa.Array) -> dict:
    """Compute each set's size, digest and ``screened`` sample: the n-grams at the low end of the hash range.

    The sampling rate is twice the fraction of n-grams a matching set may leave unshared, so an unrelated text has
    enough unique n-grams in its sample to be pruned.
    """
    sets = list(shingle_sets(texts, join.gram_words))
    hash_cutoff = (2**64 - 1) * min(2 * (100 - join.percent), 100) // 100 - 2**63
    return {
        "n_shingles": [len(ngrams) for ngrams in sets],
        "digest": [xxhash.xxh3_128_digest(ngrams) for ngrams in sets],
        "screened": [ngrams[: ngrams.searchsorted(hash_cutoff)] for ngrams in sets],
    }


def _extract_ngrams(join: JaccardJoin, texts: pa.Array) -> dict:
    return {"grams": list(shingle_sets(texts, join.gram_words))}


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct set, with the ``origin`` of a representative text.

    Partial aggregation combines duplicates before the shuffle.
    """
    representative = expr("min(struct(origin, n_shingles, screened)) AS one")
    by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
    deduplicated = by_digest.agg(
        F.min("origin.doc_id").alias("class_id"),
        F.count("*").alias("copies"),
        representative,
    )
    return deduplicated.selectExpr(
        "monotonically_increasing_id() AS node", "digest", "class_id", "copies", "one.*"
    )


def _select_candidates(
    sets: DataFrame, texts: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Prune sets whose sampled n-grams rule out any match, and return the full ``grams`` of the rest."""
    by_ngram = sets.selectExpr("node", "explode(screened) AS gram").groupBy("gram")
    unique_ngrams = by_ngram.agg(
        expr("if(count(*) = 1, min(node), NULL) AS node")
    ).filter("node IS NOT NULL")
    counts = sets.select("node", "origin", "n_shingles").join(
        unique_ngrams.groupBy("node").count(), "node", "left"
    )
    candidates = materialize(
        counts.filter(join.could_link("n_shingles - coalesce(count, 0)")),
        "wanted-texts",
    )
    # Candidates grow with the corpus, so never broadcast them. Deduplication reuses the sort-merge join's ordering.
    candidate_texts = texts.join(candidates.hint("merge"), "origin").dropDuplicates(
        ["origin"]
    )
    ngrams = annotate(
        candidate_texts,
        [col("text")],
        "grams array<long>",
        lambda: partial(_extract_ngrams, join),
    )
    return ngrams.select("node", "n_shingles", "grams")


def _apply_global_token_order(candidates: DataFrame, join: JaccardJoin) -> DataFrame:
    """Encode each set as ascending ``tokens`` with ``weights``, using its minimum n-gram hash as the ``anchor``.

    N-grams that occur in exactly the same sets collapse into one token, so a duplicated passage takes one step in a
    trie. A token's high bits increase with the number of sets that contain it.
    """
    postings = candidates.selectExpr("node", "explode(grams) AS gram")
    token = "shiftleft(bigint(4 * log2(count(*))), 55) + shiftrightunsigned(bit_xor(xxhash64(node)), 9) AS token"
    shared_ngrams = (
        postings.groupBy("gram")
        .agg(expr(token), expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    ordered_sets = (
        postings.join(
            materialize(shared_ngrams.drop("holders"), "shared-grams"), "gram"
        )
        .groupBy("node", "token")
        .count()
        .groupBy("node")
        .agg(
            expr("sort_array(collect_list(struct(token, count))) AS path"),
            expr("sum(count) AS n_shared"),
        )
    )
    return (
        ordered_sets.join(
            candidates.selectExpr("node", "n_shingles", "grams[0] AS anchor"), "node"
        )
        .filter(join.could_link("n_shared"))
        .selectExpr(
            "node",
            "n_shingles",
            "n_shared",
            "anchor",
            "path.token AS tokens",
            "path.count AS weights",
        )
    )


def _assign_tries(ordered_sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Assign each set a ``trie`` by length bucket and anchor order. Similar sets usually share an anchor and a trie."""
    length_bits = f"greatest(int(ceil(log2(size(tokens)))), {_MIN_SET_BITS})"
    trie = f"shiftright(place, greatest({join.trie_bits} - {length_bits}, 0)) * 32 + {length_bits} AS trie"
    return sort_into_slices(ordered_sets, ["anchor", "node"]).selectExpr(
        "* EXCEPT (anchor, slice, place)", trie
    )


def _as_ordered_sets(rows: pa.Table) -> OrderedSets:
    tokens = rows["tokens"].combine_chunks()
    weights = rows["weights"].combine_chunks()
    bounds = bounds_from_sizes(tokens.value_lengths().to_numpy())
    return OrderedSets(
        tokens.flatten().to_numpy(),
        weights.flatten().to_numpy(),
        bounds,
        rows["n_shingles"].to_numpy(),
    )


def _emit_prefixes(percent: int, batches: Batches) -> Batches:
    """Yield each set's prefix-filter tokens, with the number of n-grams remaining from each token as ``reach``."""
    for batch in batches:
        sets = _as_ordered_sets(pa.table(batch))
        positions = np.flatnonzero(sets.in_prefix(percent))
        rows = batch.select(["node", "trie", "n_shingles"]).take(
            np.searchsorted(sets.bounds, positions, "right") - 1
        )
        yield rows.append_column("token", sets.tokens[positions]).append_column(
            "reach", sets.remaining()[positions]
        )


def _split_index_and_probes(batches: Batches) -> tuple[pa.Table, Iterator[pa.Table]]:
    """Split one trie's rows into a table of sets to index, which must come first, and a stream of probe sets."""
    buffered_batches = []
    for batch in batches:
        buffered_batches.append(batch)
        if batch["is_stored"].false_count:
            break
    buffered_rows = pa.Table.from_batches(buffered_batches)
    probe_stream = (
        rows.filter(rows["seeks"])
        for rows in chain([buffered_rows], map(pa.table, batches))
    )
    return buffered_rows.filter(buffered_rows["is_stored"]), probe_stream


def _iter_growing_batches(count: int) -> Iterator[np.ndarray]:
    start = 0
    while start < count:
        indices = np.arange(start, min(2 * start + 1, start + _MAX_BATCH_SIZE, count))
        yield indices
        start += len(indices)


def _emit_similar_pairs(percent: int, batches: Batches) -> Batches:
    """Yield every match between a probe set and a set indexed in one trie, with the overlap size as ``common``."""
    indexed, probe_stream = _split_index_and_probes(batches)
    trie = SetTrie(_as_ordered_sets(indexed), percent)
    indexed_nodes = indexed["node"].to_numpy()
    for probes in probe_stream:
        sets = _as_ordered_sets(probes)
        nodes = probes["node"].to_numpy()
        for indices in _iter_growing_batches(len(sets)):
            for probe, match, overlap in trie.matches(
                sets.take(indices), nodes[indices], indexed_nodes
            ):
                yield pa.record_batch(
                    {
                        "node": nodes[indices[probe]],
                        "other": indexed_nodes[match],
                        "common": overlap,
                    }
                )


def _merge_groups(percent: int, batches: Batches) -> Batches:
    """Yield one edge per component merge caused by a match between a probe set and a set indexed in one trie.

    Sets already in a probe's component are skipped. Probes run in batches of increasing size, so the first few connect
    a cluster of near-duplicates and the rest have nothing left to search.
    """
    indexed, probe_stream = _split_index_and_probes(batches)
    trie = SetTrie(_as_ordered_sets(indexed), percent)
    initial_components = current_components = indexed["component"].to_numpy()
    for probes in probe_stream:
        sets = _as_ordered_sets(probes)
        all_components = np.concatenate(
            [initial_components, current_components, probes["component"].to_numpy()]
        )
        component_ids, dense_ids = np.unique(all_components, return_inverse=True)
        indexed_ids, current_ids, probe_ids = np.split(
            dense_ids, [len(indexed), 2 * len(indexed)]
        )
        roots = previous_roots = find_component_roots(
            len(component_ids), indexed_ids, current_ids
        )
        for indices in _iter_growing_batches(len(sets)):
            probe_roots, indexed_roots = roots[probe_ids[indices]], roots[indexed_ids]
            matches = trie.matches(sets.take(indices), probe_roots, indexed_roots)
            if edges := [
                (probe_roots[probe], indexed_roots[match])
                for probe, match, _ in matches
            ]:
                roots = find_component_roots(
                    len(component_ids), *np.concatenate(edges, axis=1)
                )[roots]
        is_merged = (previous_roots == np.arange(len(component_ids))) & (
            roots != previous_roots
        )
        yield pa.record_batch(
            {"node": component_ids[is_merged], "other": component_ids[roots[is_merged]]}
        )
        current_components = component_ids[roots[indexed_ids]]


class _TrieIndex:
    """An index of the documents' n-gram sets, partitioned into tries and materialized in the scratch directory."""

    def __init__(
        self, docs: DataFrame, join: JaccardJoin, id_column: str, text_column: str
    ):
        self._join = join
        texts = docs.select(
            col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
        )
        texts = texts.selectExpr(
            "struct(doc_id, xxhash64(text) AS text_hash) AS origin", "text"
        )
        schema = "n_shingles long, digest binary, screened array<long>"
        signatures = annotate(
            texts, [col("text")], schema, lambda: partial(_compute_signatures, join)
        )
        self._described = materialize(signatures.drop("text"), "described-texts")
        self.sets = materialize(_deduplicate_sets(self._described), "distinct-sets")
        candidates = materialize(
            _select_candidates(self.sets, texts, join), "contenders"
        )
        self._stored = _assign_tries(_apply_global_token_order(candidates, join), join)
        schema = "node long, trie long, n_shingles long, token long, reach long"
        self._prefixes = materialize(
            self._stored.mapInArrow(partial(_emit_prefixes, join.percent), schema),
            "prefixes",
        )

    def documents(self, labels: DataFrame, column: str, *exprs: str) -> DataFrame:
        """Join ``labels`` to every input row on ``digest`` and select ``column`` plus any extra ``exprs``.

        A missing label defaults to the document's own id.
        """
        rows = self._described.join(labels, "digest", "left")
        return rows.selectExpr(
            "origin.doc_id",
            "n_shingles",
            f"coalesce({column}, origin.doc_id) AS {column}",
            *exprs,
        )

    def leaders_visits(self) -> DataFrame:
        """For each prefix token, route the set with the largest remaining fraction to other tries with that token."""
        leader = expr(
            "max_by(struct(node, trie, n_shingles, reach), struct(reach / n_shingles, node)) AS leader"
        )
        leaders = self._prefixes.groupBy("token").agg(
            leader, expr("min(trie) < max(trie) AS is_scattered")
        )
        probes = leaders.filter("is_scattered").select("token", "leader.*")
        return self._visits(probes, self._directory(self._prefixes), "true")

    def remaining_visits(self, components: DataFrame | None = None) -> DataFrame:
        """Route probes to compare all sets that share a prefix token but are in different tries and ``components``.

        Sets in a token's largest component are not routed, so an already connected cluster adds no further cost.
        """
        prefixes = _with_components(self._prefixes, components)
        counts = prefixes.groupBy("token", "component").count().groupBy("token")
        counts = counts.agg(
            expr("max(struct(count, component)).component AS main"),
            expr("count(*) AS groups"),
        )
        cross_component_tokens = materialize(
            counts.filter("groups > 1").drop("groups"), "mixed-tokens"
        )
        unresolved_prefixes = materialize(
            prefixes.join(cross_component_tokens, "token"), "unsettled-prefixes"
        )
        single_component_expr = (
            "if(min(component) = max(component), min(component), NULL) AS sole_group"
        )
        token_index = self._directory(
            unresolved_prefixes,
            "bool_or(component = main) AS has_main",
            single_component_expr,
        )
        predicate = "(has_main OR target < trie) AND NOT sole_group <=> component"
        return self._visits(
            unresolved_prefixes.filter("component != main"), token_index, predicate
        )

    def mergers(
        self, routes: DataFrame, components: DataFrame | None = None
    ) -> DataFrame:
        """Return edges that give the same connectivity as the routed probes' matches, beyond known ``components``."""
        return self._traversed(
            routes, components, _merge_groups, "node long, other long"
        )

    def links(self, routes: DataFrame) -> DataFrame:
        """Return all matching pairs found by the probes. Some pairs appear in both directions."""
        return self._traversed(
            routes, None, _emit_similar_pairs, "node long, other long, common long"
        )

    def _traversed(
        self,
        routes: DataFrame,
        components: DataFrame | None,
        probe_fn: Callable,
        schema: str,
    ) -> DataFrame:
        """Probe each trie with the sets routed to it. Without ``components`` from a prior pass, also self-join it."""
        sets = _with_components(self._stored, components)
        indexed = (
            sets
            if components is None
            else sets.join(routes.select("trie").distinct(), "trie", "left_semi")
        )
        indexed = indexed.withColumns(
            {"is_stored": lit(True), "seeks": lit(components is None)}
        )
        probes = (
            sets.drop("trie")
            .join(routes, "node")
            .withColumns({"is_stored": lit(False), "seeks": lit(True)})
        )
        sort_keys = [desc("is_stored"), expr("n_shingles / n_shared"), "node"]
        trie_rows = indexed.unionByName(probes)
        probe_fn = partial(probe_fn, self._join.percent)
        return materialize(
            map_sorted_groups(trie_rows, ["trie"], sort_keys, probe_fn, schema), "links"
        )

    def _directory(self, prefixes: DataFrame, *extra_aggs: str) -> DataFrame:
        """For each token and ``target`` trie, aggregate the bounds used to prune probes that cannot match there."""
        percent = self._join.percent
        bounds = (
            "min(n_shingles) AS smallest",
            f"max({100 + percent} * reach - {percent} * n_shingles) AS merit",
        )
        return prefixes.groupBy("token", col("trie").alias("target")).agg(
            *map(expr, (*bounds, *extra_aggs))
        )

    def _visits(
        self, probes: DataFrame, token_index: DataFrame, predicate: str
    ) -> DataFrame:
        percent = self._join.percent
        routes = (
            probes.join(token_index, "token")
            .filter(
                f"target != trie AND merit >= {percent} * n_shingles AND {predicate}"
            )
            .filter(f"{100 + percent} * reach >= {percent} * (n_shingles + smallest)")
        )
        return materialize(
            routes.selectExpr("node", "target AS trie").distinct(), "visits"
        )


def _with_components(df: DataFrame, components: DataFrame | None) -> DataFrame:
    if components is None:
        return df.withColumn("component", col("node"))
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def find_similar_groups(
    docs: DataFrame,
    join: JaccardJoin = JaccardJoin(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group similar documents into connected components. Returns ``doc_id``, ``n_shingles`` and ``component_id``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than an n-gram counts as one n-gram.
    N-grams are compared by their 64-bit hashes, and the similarity threshold is inclusive. ``component_id`` is the
    smallest id in the component. Comparisons between documents that are already connected are skipped.

    Each input row produces one output row based on its own text, even if rows or ids are duplicated. A null or blank
    text matches nothing. A row with a null id can connect others but never supplies the component id. Texts are never
    truncated, other columns are ignored, and empty input returns an empty DataFrame.
    """

    def compute_groups() -> DataFrame:
        index = _TrieIndex(docs, join, id_column, text_column)
        components = connected_components(index.mergers(index.leaders_visits()))
        remaining_edges = index.mergers(index.remaining_visits(components), components)
        components = connected_components(
            remaining_edges.union(components.select("node", "component"))
        )
        members = materialize(
            _with_components(
                index.sets.select("node", "digest", "class_id"), components
            ),
            "grouped",
        )
        labels = materialize(
            members.groupBy("component").agg(F.min("class_id").alias("component_id")),
            "group-names",
        )
        return index.documents(members.join(labels, "component"), "component_id")

    return run_and_checkpoint(docs.sparkSession, "similar-groups", compute_groups)


def find_similar_pairs(
    docs: DataFrame,
    join: JaccardJoin = JaccardJoin(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SimilarPairs:
    """Return each matching pair of distinct sets once, along with the mapping from documents to sets.

    Edge cases are handled as in ``find_similar_groups``. A cluster of near-duplicates produces a quadratic number of
    pairs; ``find_similar_groups`` connects it without enumerating them.
    """
    index = _TrieIndex(docs, join, id_column, text_column)
    edges = index.links(index.remaining_visits())
    edges = edges.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other", "common"
    ).distinct()
    classes = index.sets.selectExpr(
        "node", "struct(class_id, n_shingles, copies) AS one"
    )
    pairs = materialize(
        edges.join(classes, "node").join(classes.toDF("other", "two"), "other"),
        "linked-classes",
    )
    match_counts = pairs.select("node", "two.copies").union(
        pairs.select("other", "one.copies")
    )
    match_counts = match_counts.groupBy("node").agg(F.sum("copies").alias("partners"))
    set_stats = index.sets.select("node", "digest", "class_id", "copies").join(
        match_counts, "node", "left"
    )
    return SimilarPairs(
        index.documents(
            set_stats,
            "class_id",
            "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
        ),
        pairs.selectExpr(
            "least(one, two).class_id AS class_id",
            "greatest(one, two).class_id AS other_class_id",
            "common AS n_common",
            "common / (one.n_shingles + two.n_shingles - common) AS jaccard",
        ),
    )
