import random
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetfuel.llm.jaccard_join import (
    JaccardJoin,
    find_similar_groups,
    find_similar_pairs,
)
from fleetfuel.llm.queries import similar_documents
from fleetfuel.llm.queries_sql import SIMILAR_DOCUMENTS
from fleetfuel.llm.ragged import bounds_from_sizes
from fleetfuel.llm.set_trie import OrderedSets, SetTrie
from tests.llm.support import (
    collect_by_id,
    documents,
    prose,
    run_concurrently,
    run_sql_by_id,
)

# Each set is a token range with some tokens removed, paired with a count of elements unique to that set.
TOKEN_SETS = st.lists(
    st.builds(
        lambda length, excluded, num_unique: (
            sorted(set(range(length)) - excluded | {length}),
            num_unique,
        ),
        st.sampled_from([2, 5, 58, 60]),
        st.sets(st.integers(0, 60), max_size=12),
        st.integers(0, 6),
    ),
    min_size=1,
    max_size=14,
)


def weight_of(tokens):
    return sum(token % 3 + 1 for token in tokens)


def make_ordered_sets(sets):
    tokens = np.array([token for set_tokens, _ in sets for token in set_tokens])
    sizes = np.array(
        [weight_of(set_tokens) + num_unique for set_tokens, num_unique in sets]
    )
    return OrderedSets(
        tokens,
        tokens % 3 + 1,
        bounds_from_sizes([len(set_tokens) for set_tokens, _ in sets]),
        sizes,
    )


def get_ngrams(text, n):
    words = (
        (" ".join(text) if isinstance(text, list) else text or "")
        .encode()
        .lower()
        .split()
    )
    return frozenset(
        tuple(words[pos : pos + n])
        for pos in range(max(len(words) - n + 1, min(len(words), 1)))
    )


def brute_force_similar_pairs(sets, threshold_pct):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]


def brute_force_groups(rows, join):
    sets = [get_ngrams(text, join.gram_words) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for left, right in brute_force_similar_pairs(sets, join.percent):
        if right not in groups[left]:
            for member in (merged := groups[left] | groups[right]):
                groups[member] = merged
    group_ids = [
        min((rows[n][0] for n in group if rows[n][0] is not None), default=None)
        for group in groups
    ]
    return sorted(
        (
            (row[0], len(ngrams), group_id)
            for row, ngrams, group_id in zip(rows, sets, group_ids)
        ),
        key=str,
    )


def collect_similar_groups(spark, rows, join, conflicting_columns=()):
    return sorted(
        map(
            tuple,
            find_similar_groups(
                documents(spark, rows, conflicting_columns), join
            ).collect(),
        ),
        key=str,
    )


@pytest.fixture(scope="module")
def edited_copies():
    """Generate near-duplicate clusters by editing earlier texts, so many pairs fall near any similarity threshold."""
    rng, texts = random.Random(3), []
    for cluster_id, size in enumerate([150, 40, 9, 3, 2, 2, 1, 1]):
        members = [prose(cluster_id, rng.randint(30, 120)) + prose("footer", 12)]
        while len(members) < size:
            words = list(rng.choice(members[: rng.choice([1, size])]))
            for _ in range(rng.randint(0, 4)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 2)] = prose(
                    rng.randrange(5), rng.randint(0, 2)
                )
            members.append(words)
        texts += members
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@settings(deadline=None, max_examples=300)
@given(TOKEN_SETS, TOKEN_SETS, st.sampled_from([30, 60, 85, 100]), st.integers(1, 20))
def test_trie_returns_exactly_the_similar_sets_with_different_labels(
    indexed_sets, probes, threshold_pct, label_count
):
    trie = SetTrie(make_ordered_sets(indexed_sets), threshold_pct)
    labels = np.arange(20) % label_count
    batches = trie.matches(
        make_ordered_sets(probes), labels[: len(probes)], labels[: len(indexed_sets)]
    )
    expected = []
    for probe_id, (tokens, num_unique) in enumerate(probes):
        for set_id, (other_tokens, other_num_unique) in enumerate(indexed_sets):
            overlap = weight_of({*tokens} & {*other_tokens})
            union = weight_of({*tokens, *other_tokens}) + num_unique + other_num_unique
            if (
                labels[probe_id] != labels[set_id]
                and 100 * overlap >= threshold_pct * union
            ):
                expected.append((probe_id, set_id, overlap))
    assert sorted(match for batch in batches for match in zip(*batch)) == expected


def test_groups_match_brute_force_regardless_of_trie_size(cluster_like, edited_copies):
    cluster_like.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    for join in (JaccardJoin(4, 85, trie_bits=11), JaccardJoin(2, 92)):
        assert collect_similar_groups(
            cluster_like, edited_copies, join
        ) == brute_force_groups(edited_copies, join)


def test_emits_each_similar_pair_of_distinct_sets_once(spark, edited_copies):
    join = JaccardJoin(3, 80, trie_bits=12)
    class_ids = {
        get_ngrams(text, 3): doc_id
        for doc_id, text in sorted(edited_copies, reverse=True)
    }
    sets = sorted(class_ids, key=class_ids.get)
    pairs = find_similar_pairs(documents(spark, edited_copies), join)
    assert dict(pairs.members.select("doc_id", "class_id").collect()) == {
        doc_id: class_ids[get_ngrams(text, 3)] for doc_id, text in edited_copies
    }
    link_counts = Counter(
        chain(
            *brute_force_similar_pairs(
                [get_ngrams(text, 3) for _, text in edited_copies], 80
            )
        )
    )
    assert dict(pairs.members.select("doc_id", "n_links").collect()) == {
        doc_id: link_counts[index] for index, (doc_id, _) in enumerate(edited_copies)
    }
    similar_sets = [(sets[i], sets[j]) for i, j in brute_force_similar_pairs(sets, 80)]
    expected = [
        (
            class_ids[left],
            class_ids[right],
            len(left & right),
            len(left & right) / len(left | right),
        )
        for left, right in similar_sets
    ]
    assert sorted(map(tuple, pairs.links.collect())) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    long_doc = prose(1, 150_000)
    threshold_doc = [f"w{index}" for index in range(23)]
    rows = [
        *[(1, None), (2, ""), (3, " \t\n"), (4, None)],
        *[
            (5, "Two WORDS"),
            (6, "two\twords "),
            (6, "two\twords "),
            (7, "two words É"),
            (8, "two words é"),
        ],
        *[(9, long_doc), (10, long_doc[:-9000]), (11, long_doc[:100_000])],
        *[(12, threshold_doc), (13, threshold_doc[:20]), (14, threshold_doc[4:])],
        *[
            (None, prose(2, 50)),
            (15, prose(2, 51)),
            (15, prose(3, 50)),
            (16, prose(3, 50)),
            (None, "alone"),
        ],
    ]
    join = JaccardJoin(4, 85)
    conflicting_columns = ("node", "digest", "n_shingles", "component_id", "origin")
    edge_case_result, empty_result = run_concurrently(
        lambda: collect_similar_groups(
            spark.newSession(), rows, join, conflicting_columns
        ),
        lambda: collect_similar_groups(spark, [], join),
    )
    assert edge_case_result == brute_force_groups(rows, join)
    assert empty_result == []


def test_similar_documents_matches_reference_sql(spark, corpus_dir, corpus_table):
    expected = run_sql_by_id(SIMILAR_DOCUMENTS, documents=corpus_table("documents"))
    assert collect_by_id(similar_documents(spark, corpus_dir)) == expected
