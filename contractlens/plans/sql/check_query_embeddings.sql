-- Per logged model: query vector problems, and whether the collection holds the model.
WITH q AS (
  SELECT model, query_embedding AS v,
         sqrt(list_sum(list_transform(query_embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS norm,
         list_bool_and(list_transform(query_embedding, lambda x: x = 0)) AS zero
  FROM search_log
), held AS (
  SELECT DISTINCT model FROM chunk_vectors
  WHERE model IS NOT NULL AND embedding IS NOT NULL AND len(embedding) = 64
    AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0))
)
SELECT q.model, count(*) AS n_requests,
       count(*) FILTER (WHERE v IS NULL) AS n_null,
       count(*) FILTER (WHERE v IS NOT NULL AND len(v) <> 64) AS n_wrong_dimension,
       count(*) FILTER (WHERE len(v) = 64 AND zero) AS n_zero,
       count(*) FILTER (WHERE len(v) = 64 AND NOT zero AND abs(norm - 1.0) > 0.001) AS n_not_unit,
       bool_or(held.model IS NOT NULL) AS in_collection
FROM q LEFT JOIN held ON q.model = held.model
GROUP BY q.model
