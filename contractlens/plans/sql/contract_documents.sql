-- Documents: non-empty cleaned text with typed metadata.
WITH a AS (
  SELECT contract_id, agency_name,
         coalesce(TRY_CAST(replace(replace(nullif(regexp_extract(raw_content,
           '(?:R\$|VALOR:)[ \t\n\r\x0B\f]?([0-9.]+,[0-9]{2})', 1), ''), '.', ''), ',', '.') AS FLOAT)::DOUBLE, 0.0) AS v,
         trim(regexp_replace(regexp_replace(raw_content, '[ \t\n\r\x0B\f]+', ' ', 'g'), '[^A-Za-z0-9_ .,;:/-]', '', 'g')) AS c
  FROM contracts_raw
)
SELECT c AS content,
       {'contract_id': contract_id, 'agency_name': agency_name, 'estimated_value': v,
        'risk_level': CASE WHEN v > 1000000 THEN 'HIGH' WHEN v > 100000 THEN 'MEDIUM' ELSE 'LOW' END} AS metadata
FROM a WHERE length(c) > 0
