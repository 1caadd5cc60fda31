-- Stored chunks re-embedded with the offline signed feature-hashing model.
WITH src AS (
  SELECT chunk_id AS id, translate(content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_ascii
  FROM chunk_vectors
), h AS (
  SELECT id, list_transform(
           list_filter(regexp_split_to_array(lower_ascii, '[^a-z0-9]+'), lambda t: t <> ''),
           lambda t: ('0x' || substr(md5(t), 1, 9))::BIGINT) AS codes
  FROM src
), s AS (
  SELECT id, list_transform(range(64), lambda i:
           list_sum(list_transform(codes, lambda c: CASE WHEN (c // 16) % 64 = i THEN (CASE WHEN c % 16 < 8 THEN 1 ELSE -1 END) ELSE 0 END))
         ) AS sums
  FROM h
), n AS (
  SELECT id, sums, sqrt(list_sum(list_transform(sums, lambda x: coalesce(x, 0)::DOUBLE * coalesce(x, 0)::DOUBLE))) AS norm FROM s
)
SELECT id AS chunk_id,
       CASE WHEN norm > 0 THEN list_transform(sums, lambda x: (coalesce(x, 0)::DOUBLE / norm)::FLOAT) END AS embedding,
       'hash-64' AS model
FROM n
