-- Groups of two or more stored chunks with the same model and identical vector.
WITH t AS (
  SELECT chunk_id, model, content, list_transform(embedding, lambda x: x + 0.0::FLOAT) AS v
  FROM chunk_vectors WHERE embedding IS NOT NULL
)
SELECT min(chunk_id) AS first_chunk_id, model, count(*) AS n_chunks, list_sort(list(chunk_id)) AS chunk_ids,
       count(DISTINCT content) AS n_distinct_content
FROM t GROUP BY model, v HAVING count(*) >= 2
