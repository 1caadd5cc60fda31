-- One-row quality summary of the raw feed.
WITH t AS (
  SELECT *,
    coalesce(TRY_CAST(replace(replace(nullif(regexp_extract(raw_content,
      '(?:R\$|VALOR:)[ \t\n\r\x0B\f]?([0-9.]+,[0-9]{2})', 1), ''), '.', ''), ',', '.') AS FLOAT)::DOUBLE, 0.0) AS v,
    trim(regexp_replace(regexp_replace(raw_content, '[ \t\n\r\x0B\f]+', ' ', 'g'), '[^A-Za-z0-9_ .,;:/-]', '', 'g')) AS c
  FROM contracts_raw
)
SELECT count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT contract_id, agency_name, raw_content, published_at, received_at, source_file
                              FROM contracts_raw)) AS n_distinct_rows,
       count(*) FILTER (WHERE contract_id IS NULL) AS n_null_contract_id,
       count(*) FILTER (WHERE agency_name IS NULL) AS n_null_agency_name,
       count(*) FILTER (WHERE raw_content IS NULL) AS n_null_raw_content,
       count(*) FILTER (WHERE raw_content IS NOT NULL AND length(c) = 0) AS n_empty_cleaned,
       count(*) FILTER (WHERE raw_content IS NULL OR NOT regexp_matches(raw_content,
         '(?:R\$|VALOR:)[ \t\n\r\x0B\f]?([0-9.]+,[0-9]{2})')) AS n_no_amount,
       count(*) FILTER (WHERE v > 1000000) AS n_high,
       count(*) FILTER (WHERE v > 100000 AND v <= 1000000) AS n_medium,
       count(*) FILTER (WHERE v <= 100000) AS n_low
FROM t
