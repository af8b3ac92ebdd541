"""Brute-force DuckDB reference queries for the search and deduplication jobs, for small tables."""

_FINITE_EMBEDDINGS_SUBQUERY = """(FROM embeddings WHERE embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))"""

_REACHABILITY_CTE = """reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION SELECT reached.id, links.b FROM reached JOIN links ON links.a = reached.other)"""

NEAREST_EMBEDDINGS = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v
    FROM {_FINITE_EMBEDDINGS_SUBQUERY}),
scored AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.v, d.v)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id <> d.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM {_FINITE_EMBEDDINGS_SUBQUERY}
    WHERE len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM vectors x JOIN vectors y USING (label)
    WHERE x.vec_id <> y.vec_id AND list_cosine_similarity(x.v, y.v) >= 0.98),
{_REACHABILITY_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links,
    min(other) AS component_id, id = min(other) AS kept
FROM reached GROUP BY id"""

DOCUMENT_GROUPS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n - 4, 1)),
nodes AS (
    SELECT doc_id AS id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN nodes x ON x.id = a JOIN nodes y ON y.id = b
    WHERE 100 * n >= 75 * (x.size + y.size - n)),
{_REACHABILITY_CTE}
SELECT id AS doc_id, size AS n_shingles, min(other) AS component_id
FROM reached JOIN nodes USING (id) GROUP BY id, size"""
