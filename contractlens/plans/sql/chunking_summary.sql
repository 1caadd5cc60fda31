-- Per contract of the stored collection: chunks, volume and gapless positions.
SELECT metadata.contract_id AS contract_id, count(*) AS n_chunks, count(DISTINCT chunk_index) AS n_distinct_index,
       max(chunk_index) AS max_chunk_index, sum(length(content))::BIGINT AS total_chars,
       min(chunk_index) = 0 AND count(DISTINCT chunk_index) = count(*) AND max(chunk_index) = count(*) - 1 AS gapless,
       count(*) FILTER (WHERE embedding IS NULL) AS n_null_embedding
FROM chunk_vectors GROUP BY metadata.contract_id
