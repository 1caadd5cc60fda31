-- Processed contracts: cleaned text, float32-rounded first amount, risk tier.
WITH a AS (
  SELECT contract_id, agency_name, raw_content,
         coalesce(TRY_CAST(replace(replace(nullif(regexp_extract(raw_content,
           '(?:R\$|VALOR:)[ \t\n\r\x0B\f]?([0-9.]+,[0-9]{2})', 1), ''), '.', ''), ',', '.') AS FLOAT)::DOUBLE, 0.0)
           AS estimated_value
  FROM contracts_raw
)
SELECT contract_id, agency_name, estimated_value,
       CASE WHEN estimated_value > 1000000 THEN 'HIGH' WHEN estimated_value > 100000 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       trim(regexp_replace(regexp_replace(raw_content, '[ \t\n\r\x0B\f]+', ' ', 'g'), '[^A-Za-z0-9_ .,;:/-]', '', 'g'))
         AS cleaned_content
FROM a
