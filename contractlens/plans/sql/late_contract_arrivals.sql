-- Rows received more than seven days after publication.
SELECT contract_id, agency_name, published_at, received_at,
       (epoch_us(received_at) - epoch_us(published_at)) / 3600000000.0 AS delay_hours
FROM contracts_raw
WHERE published_at IS NOT NULL AND epoch_us(received_at) - epoch_us(published_at) > 7 * 86400000000
