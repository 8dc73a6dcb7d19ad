"""DuckDB statements that restate some of the corpus queries by brute force. They share no code with the queries."""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id,
       max(doc_id) OVER equal_texts AS keep_id,
       count(*) OVER equal_texts AS group_size,
       doc_id = max(doc_id) OVER equal_texts AS kept,
       sha256(content) AS text_sha256
FROM (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
WINDOW equal_texts AS (PARTITION BY content)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""
