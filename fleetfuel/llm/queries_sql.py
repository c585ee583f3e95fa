"""Brute-force DuckDB SQL reference implementations, used in tests, of the corpus queries that have exact results."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _connected_components_sql(shingle_words: int) -> str:
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER text" for offset in range(1, shingle_words)
    )
    return f"""
WITH RECURSIVE
words AS (
    SELECT doc_id, len(list) AS n_words, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS list FROM documents)),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, {lead_exprs}) AS shingle
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - {shingle_words - 1}, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
overlap AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY 1, 2),
links AS (
    SELECT overlap.doc_id, other
    FROM overlap JOIN sizes AS a USING (doc_id) JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2"""


NEAR_DUPLICATES = (
    f"SELECT *, doc_id = component_id AS kept FROM ({_connected_components_sql(3)})"
)

SIMILAR_DOCUMENTS = _connected_components_sql(4)

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS list FROM documents),
words AS (SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM texts),
stretches AS (
    SELECT doc_id, place, word,
           string_agg(word || ' ', '') OVER (PARTITION BY doc_id ORDER BY place
                                             ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS stretch
    FROM words),
windows AS (
    SELECT item_id::VARCHAR AS item, least(len(list), 13) AS length, list[first] AS word,
           array_to_string(list[first:first + 12], ' ') || ' ' AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(list) - 12, 1) + 1)) AS first
          FROM (SELECT item_id, {_ALPHANUMERIC_WORDS} AS list FROM benchmark) WHERE len(list) > 0)),
occurrences AS (
    SELECT doc_id, item, place, length FROM stretches JOIN windows ON stretch = phrase WHERE length = 13
    UNION ALL
    SELECT doc_id, item, place, length FROM stretches JOIN windows USING (word)
    WHERE length < 13 AND starts_with(stretch, phrase)),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS hits, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS item_list
    FROM (SELECT doc_id, item, unnest(range(place, place + length)) AS hit FROM occurrences) GROUP BY 1)
SELECT doc_id, len(list) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(item_list, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN found USING (doc_id)"""

LICENSE_BASE_PHRASES = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS list FROM documents),
words AS (SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) - 1 AS place FROM texts),
places AS (
    SELECT doc_id, place, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text, '') AS stretch,
           CASE WHEN starts_with(stretch, 'cc by ') THEN 'cc-by' WHEN stretch = 'general public license ' THEN 'gpl'
                WHEN stretch = 'all rights reserved ' THEN 'reserved' END AS label
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL)
SELECT doc_id, len(list) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY 1, 2"""
