-- Search restricted to chunks of HIGH-risk contracts.
WITH r AS (
  SELECT query_id, query, coalesce(k, 2) AS ke, model, query_embedding AS qe FROM search_log
  WHERE query IS NOT NULL AND coalesce(k, 2) BETWEEN 1 AND 10 AND model IS NOT NULL AND query_embedding IS NOT NULL
    AND len(query_embedding) = 64 AND list_bool_or(list_transform(query_embedding, lambda x: x <> 0))
), c AS (
  SELECT * FROM chunk_vectors
  WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
), s AS (
  SELECT r.query_id, r.ke, c.chunk_id, c.content, c.metadata, list_sum(list_transform(list_zip(r.qe, c.embedding), lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) ** 2)) AS score
  FROM r JOIN c ON r.model = c.model WHERE c.metadata.risk_level = 'HIGH'
), ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6), chunk_id) AS rank FROM s)
SELECT query_id, rank::INTEGER AS rank, chunk_id, content, score, metadata FROM ranked WHERE rank <= ke
