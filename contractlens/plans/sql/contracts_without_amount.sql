-- Rows with a contract id whose amount cannot be read.
SELECT contract_id, agency_name, received_at, source_file,
       CASE WHEN raw_content IS NULL THEN 'null_text' ELSE 'no_amount' END AS reason
FROM contracts_raw
WHERE contract_id IS NOT NULL
  AND (raw_content IS NULL OR NOT regexp_matches(raw_content, '(?:R\$|VALOR:)[ \t\n\r\x0B\f]?([0-9.]+,[0-9]{2})'))
