"""Independent DuckDB SQL reference implementations of selected queries, used to compute expected test results."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), stored AS (
    SELECT *, if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), page_id) AS stored_with
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(stored_with = page_id, 'response', 'revisit') AS record_type,
       nullif(stored_with, page_id) AS refers_to
FROM stored
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""
