"""Brute-force DuckDB reference queries for the embedding jobs, for small tables of equal-length vectors."""

_FINITE = """
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"""

NEAREST_EMBEDDINGS = f"""
WITH grid AS (SELECT vec_id, list_transform(vector, lambda x: floor(1024 * x)) AS vector FROM ({_FINITE})),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM grid q JOIN grid c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE usable AS (SELECT * FROM ({_FINITE}) WHERE len(list_filter(vector, lambda x: x <> 0)) > 0),
links AS (
    SELECT a.vec_id, b.vec_id AS partner FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT reached.vec_id, partner FROM reached JOIN links ON links.vec_id = other)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id"""
