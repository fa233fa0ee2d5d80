WITH calls AS (
    SELECT *, gas_used * gas_price AS fee FROM dated JOIN receipts USING (hash, block_hash)
    WHERE gas_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY received_at DESC, line_no DESC) = 1
)
SELECT month, to_address AS address, count(*) AS n, count(*) FILTER (status = 0) AS n_failed,
       count(DISTINCT from_address) FILTER (status = 0 AND from_address <> '') AS n_failed_senders,
       n_failed / n AS failed_share, sum(fee) AS fees_paid,
       coalesce(sum(fee) FILTER (status = 0), 0) AS fees_lost
FROM calls WHERE to_address <> '' AND to_address IN (SELECT address FROM contracts)
GROUP BY month, to_address
