-- Rows stating two or more amounts.
WITH t AS (
  SELECT contract_id,
         regexp_extract_all(raw_content, '(?:R\$|VALOR:)[ \t\n\r\x0B\f]?([0-9.]+,[0-9]{2})', 1) AS a
  FROM contracts_raw
)
SELECT contract_id, len(a)::INTEGER AS n_amounts,
       TRY_CAST(replace(replace(a[1], '.', ''), ',', '.') AS DECIMAL(18,2)) AS first_amount,
       list_max(list_transform(a, lambda s: TRY_CAST(replace(replace(s, '.', ''), ',', '.') AS DECIMAL(18,2)))) AS max_amount
FROM t WHERE len(a) >= 2
