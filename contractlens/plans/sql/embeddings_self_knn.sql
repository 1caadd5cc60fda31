-- Ten nearest vectors of every labelled vector, itself included, with label agreement.
WITH e AS (
  SELECT vec_id, label, embedding FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x)))
), s AS (
  SELECT a.vec_id, b.vec_id AS neighbor_id, a.label = b.label AS same_label,
         list_sum(list_transform(list_zip(a.embedding, b.embedding), lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) ** 2)) AS score
  FROM e a JOIN e b ON len(a.embedding) = len(b.embedding)
), ranked AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY round(score, 6), neighbor_id) AS rank FROM s)
SELECT vec_id, rank::INTEGER AS rank, neighbor_id, score, same_label FROM ranked WHERE rank <= 10
