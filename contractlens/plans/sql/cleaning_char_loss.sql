-- Code points removed by ASCII-only cleaning.
WITH t AS (
  SELECT contract_id, length(raw_content)::INTEGER AS raw_chars,
         length(trim(regexp_replace(regexp_replace(raw_content, '[ \t\n\r\x0B\f]+', ' ', 'g'), '[^A-Za-z0-9_ .,;:/-]', '', 'g')))::INTEGER
           AS cleaned_chars,
         length(regexp_replace(raw_content, '[\x00-\x7F]', '', 'g'))::INTEGER AS non_ascii_chars
  FROM contracts_raw WHERE raw_content IS NOT NULL
)
SELECT contract_id, raw_chars, cleaned_chars, non_ascii_chars, raw_chars - cleaned_chars AS deleted_chars FROM t
