-- Stored chunks that would break or distort search, with their first problem.
WITH t AS (
  SELECT chunk_id, model, coalesce(len(embedding), 0)::INTEGER AS n_values,
    CASE WHEN embedding IS NULL THEN 'embedding_missing'
         WHEN len(embedding) <> 64 THEN 'embedding_dimension'
         WHEN list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'embedding_nonfinite'
         WHEN list_bool_and(list_transform(embedding, lambda x: x = 0)) THEN 'embedding_zero'
         WHEN abs(sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) - 1.0) > 0.001 THEN 'embedding_not_unit'
         WHEN metadata IS NULL THEN 'metadata_missing'
         WHEN metadata.contract_id IS NULL THEN 'contract_missing'
    END AS problem
  FROM chunk_vectors
)
SELECT * FROM t WHERE problem IS NOT NULL
