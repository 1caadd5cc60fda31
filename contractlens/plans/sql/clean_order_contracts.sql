-- Cleaning applied to stand-in contracts derived from orders, customer and nation.
WITH o AS (
  SELECT o_orderkey, n_name, c_mktsegment, o_orderpriority,
         translate(format('{:,.2f}', (coalesce(o_totalprice, 0.0)::DECIMAL(18,2) * 4)::DOUBLE), ',.', '.,') AS x
  FROM orders LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
), r AS (
  SELECT 'CNT-' || lpad(o_orderkey::VARCHAR, 9, '0') AS contract_id, n_name AS agency_name,
         'CONTRATAÇÃO DE SERVIÇOS' || chr(9) || chr(10) || coalesce(c_mktsegment, '') || ' ' || coalesce(o_orderpriority, '') || ' ' ||
         CASE o_orderkey % 10 WHEN 0 THEN 'SEM VALOR.' WHEN 1 THEN 'VALOR: ' || x || '.'
              WHEN 2 THEN 'R$ ' || x || '. VALOR MENSAL: R$ 1.000,00.' ELSE 'R$ ' || x || '.' END AS raw_content
  FROM o
), a AS (
  SELECT contract_id, agency_name, raw_content,
         coalesce(TRY_CAST(replace(replace(nullif(regexp_extract(raw_content,
           '(?:R\$|VALOR:)[ \t\n\r\x0B\f]?([0-9.]+,[0-9]{2})', 1), ''), '.', ''), ',', '.') AS FLOAT)::DOUBLE, 0.0)
           AS estimated_value
  FROM r
)
SELECT contract_id, agency_name, estimated_value,
       CASE WHEN estimated_value > 1000000 THEN 'HIGH' WHEN estimated_value > 100000 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       trim(regexp_replace(regexp_replace(raw_content, '[ \t\n\r\x0B\f]+', ' ', 'g'), '[^A-Za-z0-9_ .,;:/-]', '', 'g'))
         AS cleaned_content
FROM a
