"""Brute-force (all-pairs) reference implementations of the deduplication jobs in DuckDB SQL.

These queries are not meant to scale. The tests compare their results with the jobs' output.
"""

_REACHABLE_CTE = """reachable (id, other) AS (
    SELECT id, id FROM nodes
    UNION SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
), components AS (SELECT id, min(other) AS component_id FROM reachable GROUP BY id)"""

EXACT_DUPLICATES = r"""
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM (
    SELECT doc_id, coalesce(length(text), 0) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
WINDOW best_first AS (PARTITION BY content ORDER BY code_points DESC, doc_id)
"""

NEAR_DUPLICATE_CLUSTERS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), nodes AS (
    SELECT id, list_distinct(list_transform(
        range(greatest(len(words) - 4, sign(len(words)))),
        lambda start: array_to_string(words[start + 1:start + 5], ' ')
    )) AS shingles, len(shingles) AS size
    FROM split
), postings AS (
    SELECT id, size, unnest(shingles) AS shingle FROM nodes
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM postings AS a JOIN postings AS b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), {_REACHABLE_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id FROM nodes JOIN components USING (id)
"""

VECTOR_CLUSTERS = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
      AND len(list_filter(vector, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM usable AS a JOIN usable AS b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), {_REACHABLE_CTE}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links USING (id) GROUP BY id, component_id
"""
