-- Latest published version per contract id, with row and version counts.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY contract_id
           ORDER BY published_at DESC NULLS LAST, received_at DESC NULLS LAST, raw_content DESC NULLS LAST,
                    agency_name DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY contract_id) AS n_rows,
         count(DISTINCT raw_content) OVER (PARTITION BY contract_id)
           + max(CASE WHEN raw_content IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY contract_id) AS n_versions
  FROM contracts_raw WHERE contract_id IS NOT NULL
)
SELECT contract_id, agency_name, raw_content, published_at, received_at, n_rows, n_versions::BIGINT AS n_versions
FROM r WHERE rn = 1
