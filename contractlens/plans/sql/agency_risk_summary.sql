-- Current contracts per agency and tier.
WITH cur AS (
  SELECT contract_id, agency_name, published_at, received_at,
         coalesce(TRY_CAST(replace(replace(nullif(regexp_extract(raw_content,
           '(?:R\$|VALOR:)[ \t\n\r\x0B\f]?([0-9.]+,[0-9]{2})', 1), ''), '.', ''), ',', '.') AS FLOAT)::DOUBLE, 0.0)
           AS estimated_value
  FROM (SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY published_at DESC NULLS LAST,
                  received_at DESC NULLS LAST, raw_content DESC NULLS LAST,
                  agency_name DESC NULLS LAST) AS rn
        FROM contracts_raw WHERE contract_id IS NOT NULL) WHERE rn = 1
), c AS (
  SELECT *, CASE WHEN estimated_value > 1000000 THEN 'HIGH' WHEN estimated_value > 100000 THEN 'MEDIUM' ELSE 'LOW' END
              AS risk_level
  FROM cur
)
SELECT agency_name, risk_level, count(*) AS n_contracts, sum(estimated_value) AS total_value,
       max(estimated_value) AS max_value
FROM c GROUP BY agency_name, risk_level
