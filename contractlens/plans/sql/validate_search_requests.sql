-- Every logged request with its effective k and the first reason it is rejected.
SELECT query_id, query, coalesce(k, 2)::INTEGER AS k_effective,
  CASE WHEN query IS NULL THEN 'query_missing'
       WHEN coalesce(k, 2) NOT BETWEEN 1 AND 10 THEN 'k_out_of_range'
       WHEN model IS NULL THEN 'model_missing'
       WHEN query_embedding IS NULL THEN 'embedding_missing'
       WHEN len(query_embedding) <> 64 THEN 'embedding_dimension'
       WHEN NOT list_bool_or(list_transform(query_embedding, lambda x: x <> 0)) THEN 'embedding_zero'
  END AS error
FROM search_log
