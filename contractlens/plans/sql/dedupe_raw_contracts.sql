-- Distinct raw rows with their number of copies.
SELECT contract_id, agency_name, raw_content, published_at, received_at, source_file, count(*) AS n_copies
FROM contracts_raw
GROUP BY ALL
