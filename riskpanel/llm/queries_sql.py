"""Brute-force DuckDB SQL reference implementations of selected corpus queries."""

_IS_FINITE_SQL = (
    "len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)"
)
_REACHABILITY_CTE = """reached(id, other) AS (
    SELECT id, id FROM items
    UNION
    SELECT links.id, reached.other FROM links JOIN reached ON links.other = reached.id
)"""

TOP_INNER_PRODUCTS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings WHERE {_IS_FINITE_SQL}
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""

RECORD_TYPES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           nullif(min(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + substr(bits, 5 * n + 1, 5)::BIT::INT]
           FOR n IN range(32)
       ], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM payloads)
"""

COSINE_COMPONENTS_SQL = f"""
WITH RECURSIVE items AS (
    SELECT vec_id AS id, {_IS_FINITE_SQL} AND len([x FOR x IN embedding IF x <> 0]) > 0 AS usable,
           if(usable, embedding::DOUBLE[], NULL) AS v
    FROM embeddings
), links AS (
    SELECT a.id, b.id AS other
    FROM items a JOIN items b ON a.id <> b.id AND list_cosine_similarity(a.v, b.v) >= 0.9
), {_REACHABILITY_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links,
       min(other) AS component_id, id = min(other) AS kept
FROM reached GROUP BY id
"""

SHINGLE_COMPONENTS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY id ORDER BY place) QUALIFY place <= greatest(n - 3, 0)
), items AS (
    SELECT id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (id) GROUP BY id
), sized AS (
    SELECT * FROM shingles JOIN items USING (id)
), links AS (
    SELECT a.id, b.id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), {_REACHABILITY_CTE}
SELECT id AS doc_id, size AS n_shingles, min(other) AS component_id, id = min(other) AS kept
FROM reached JOIN items USING (id) GROUP BY id, size
"""
