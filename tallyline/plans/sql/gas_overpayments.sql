WITH used AS (
    SELECT * FROM tx WHERE block_hash <> '' AND gas IS NOT NULL AND gas_price IS NOT NULL
), medians AS (
    SELECT block_hash, list(gas_price ORDER BY gas_price)[(count(*) + 1) // 2] AS median_price
    FROM used GROUP BY block_hash
)
SELECT line_no, hash, block_hash, gas_price, median_price,
       (gas_price - median_price) * gas AS overpaid
FROM used JOIN medians USING (block_hash) WHERE median_price > 0 AND gas_price > 10 * median_price
