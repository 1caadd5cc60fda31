-- Tier split of the processed table, repeats included.
WITH v AS (SELECT coalesce(TRY_CAST(replace(replace(nullif(regexp_extract(raw_content,
           '(?:R\$|VALOR:)[ \t\n\r\x0B\f]?([0-9.]+,[0-9]{2})', 1), ''), '.', ''), ',', '.') AS FLOAT)::DOUBLE, 0.0) AS estimated_value FROM contracts_raw),
t AS (SELECT *, CASE WHEN estimated_value > 1000000 THEN 'HIGH' WHEN estimated_value > 100000 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level FROM v)
SELECT risk_level, count(*) AS n_rows, count(*) FILTER (WHERE estimated_value = 0.0) AS n_zero_value,
       sum(estimated_value) AS total_value, min(estimated_value) AS min_value, max(estimated_value) AS max_value
FROM t GROUP BY risk_level
