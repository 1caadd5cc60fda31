-- First and last version's value and tier for contracts with two or more texts.
WITH v AS (
  SELECT contract_id, raw_content,
         coalesce(TRY_CAST(replace(replace(nullif(regexp_extract(raw_content,
           '(?:R\$|VALOR:)[ \t\n\r\x0B\f]?([0-9.]+,[0-9]{2})', 1), ''), '.', ''), ',', '.') AS FLOAT)::DOUBLE, 0.0) AS val,
         row_number() OVER (PARTITION BY contract_id ORDER BY published_at ASC NULLS FIRST, received_at ASC NULLS FIRST,
                            raw_content ASC NULLS FIRST) AS fst,
         row_number() OVER (PARTITION BY contract_id ORDER BY published_at DESC NULLS LAST, received_at DESC NULLS LAST,
                            raw_content DESC NULLS LAST) AS lst,
         count(DISTINCT raw_content) OVER (PARTITION BY contract_id)
           + max(CASE WHEN raw_content IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY contract_id) AS n_versions
  FROM contracts_raw WHERE contract_id IS NOT NULL
), p AS (
  SELECT contract_id, max(CASE WHEN fst = 1 THEN val END) AS first_value, max(CASE WHEN lst = 1 THEN val END) AS last_value
  FROM v WHERE n_versions >= 2 GROUP BY contract_id
)
SELECT contract_id, first_value, last_value,
       CASE WHEN first_value > 1000000 THEN 'HIGH' WHEN first_value > 100000 THEN 'MEDIUM' ELSE 'LOW' END AS first_tier,
       CASE WHEN last_value > 1000000 THEN 'HIGH' WHEN last_value > 100000 THEN 'MEDIUM' ELSE 'LOW' END AS last_tier,
       (CASE WHEN first_value > 1000000 THEN 'HIGH' WHEN first_value > 100000 THEN 'MEDIUM' ELSE 'LOW' END)
         <> (CASE WHEN last_value > 1000000 THEN 'HIGH' WHEN last_value > 100000 THEN 'MEDIUM' ELSE 'LOW' END) AS changed
FROM p
