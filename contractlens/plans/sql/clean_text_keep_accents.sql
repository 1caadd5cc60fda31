-- Cleaned text keeping Unicode letters, marks and numbers.
SELECT contract_id,
       trim(regexp_replace(regexp_replace(raw_content, '[ \t\n\r\x0B\f]+', ' ', 'g'), '[^\p{L}\p{M}\p{N}_ .,;:/-]', '', 'g'))
         AS cleaned_content
FROM contracts_raw
