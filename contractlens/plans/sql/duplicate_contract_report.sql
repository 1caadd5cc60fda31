-- Contract ids on two or more rows.
WITH d AS (
  SELECT contract_id, agency_name, raw_content, published_at, received_at, source_file, count(*) AS copies
  FROM contracts_raw WHERE contract_id IS NOT NULL GROUP BY ALL
)
SELECT contract_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct_rows,
       (sum(copies) - count(*))::BIGINT AS n_exact_repeats,
       (count(DISTINCT raw_content) + max(CASE WHEN raw_content IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_versions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM d GROUP BY contract_id HAVING sum(copies) >= 2
