-- How amounts are spelled, by the first form that applies.
WITH t AS (
  SELECT raw_content,
         nullif(regexp_extract(raw_content, '(?:R\$|VALOR:)[ \t\n\r\x0B\f]?([0-9.]+,[0-9]{2})', 1), '') AS g
  FROM contracts_raw
), f AS (
  SELECT CASE
    WHEN raw_content IS NULL THEN 'null_text'
    WHEN g IS NOT NULL THEN 'extracted'
    WHEN regexp_matches(raw_content,
      '(?:R\$|VALOR:)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[0-9]')
      THEN 'marker_no_cents'
    WHEN contains(raw_content, 'R$') OR contains(raw_content, 'VALOR:') THEN 'marker_only'
    WHEN contains(raw_content, 'r$') THEN 'lower_case_marker'
    ELSE 'none' END AS form,
    coalesce(regexp_matches(rtrim(regexp_extract(raw_content, '(?:R\$|VALOR:)[ \t\n\r\x0B\f]?([0-9.]+,[0-9]{2}[0-9.,]*)', 1), '.,'), ',.*\.'), false) AS us
  FROM t
)
SELECT form, count(*) AS n_rows, count(*) FILTER (WHERE us) AS n_us_format FROM f GROUP BY form
