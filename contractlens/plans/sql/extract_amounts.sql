-- The leftmost amount as text, as a float32-rounded double and as decimal(18,2).
WITH a AS (
  SELECT contract_id,
         nullif(regexp_extract(raw_content, '(?:R\$|VALOR:)[ \t\n\r\x0B\f]?([0-9.]+,[0-9]{2})', 1), '') AS amount_text
  FROM contracts_raw
)
SELECT contract_id, amount_text,
       TRY_CAST(replace(replace(amount_text, '.', ''), ',', '.') AS FLOAT)::DOUBLE AS amount_float,
       TRY_CAST(replace(replace(amount_text, '.', ''), ',', '.') AS DECIMAL(18,2)) AS amount_exact
FROM a
