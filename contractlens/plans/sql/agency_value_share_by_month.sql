-- Each agency's share and rank of monthly contracted value, latest versions only.
WITH cur AS (
  SELECT contract_id, agency_name, published_at,
         coalesce(TRY_CAST(replace(replace(nullif(regexp_extract(raw_content,
           '(?:R\$|VALOR:)[ \t\n\r\x0B\f]?([0-9.]+,[0-9]{2})', 1), ''), '.', ''), ',', '.') AS FLOAT)::DOUBLE, 0.0)
           AS estimated_value
  FROM (SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY published_at DESC NULLS LAST,
                  received_at DESC NULLS LAST, raw_content DESC NULLS LAST,
                  agency_name DESC NULLS LAST) AS rn
        FROM contracts_raw WHERE contract_id IS NOT NULL) WHERE rn = 1
), a AS (
  SELECT date_trunc('month', published_at AT TIME ZONE 'UTC')::DATE AS month, agency_name,
         count(*) AS n_contracts, sum(estimated_value) AS total_value
  FROM cur WHERE published_at IS NOT NULL GROUP BY ALL
)
SELECT month, agency_name, n_contracts, total_value,
       sum(total_value) OVER (PARTITION BY month) AS month_total,
       CASE WHEN sum(total_value) OVER (PARTITION BY month) <> 0
            THEN total_value / sum(total_value) OVER (PARTITION BY month) END AS share,
       rank() OVER (PARTITION BY month ORDER BY total_value DESC) AS rank
FROM a
