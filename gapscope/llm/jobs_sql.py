"""Brute-force DuckDB reference queries for validating the corpus jobs that have an exact result."""

_LOWER_CASED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_SPACED_WORD = r"'[^\x20\x09-\x0D]+'"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_LOWER_CASED}, {_ALPHANUMERIC_WORD}) AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_LOWER_CASED}, {_ALPHANUMERIC_WORD}) AS words,
        least(10, len(words)) AS width
    FROM benchmark
),
wanted AS (
    SELECT DISTINCT item_id, array_to_string(words[p : p + width - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS p FROM items WHERE width > 0)
),
passages AS (
    SELECT doc_id, p, width, array_to_string(words[p : p + width - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS p FROM docs, (SELECT DISTINCT width FROM items))
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(p, p + width)) AS word FROM passages JOIN wanted USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWER_CASED}, {_SPACED_WORD}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[p : p + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(1, len(words) - 4) + 1)) AS p FROM docs WHERE len(words) > 0)
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n_shared
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id != y.doc_id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n_shared >= 75 * (x.n + y.n - n_shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

REPEATED_SPAN_REMOVAL = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_SPACED_WORD}) AS words FROM documents),
places AS (
    SELECT doc_id, p, words[p] AS word,
        CASE WHEN p + 49 <= len(words) THEN array_to_string(words[p : p + 49], ' ') END AS passage
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS p FROM docs)
),
judged AS (
    SELECT doc_id, p, word, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM places
),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY p ROWS 49 PRECEDING) AS goes FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY p) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

EMBEDDING_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_dot_product(q.vector, r.vector)::BIGINT AS score
    FROM vectors q JOIN vectors r ON q.vec_id != r.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""
