WITH reports AS (
    SELECT DISTINCT id, address, min(received_at) OVER (PARTITION BY id) AS reported
    FROM scams WHERE address <> ''
)
SELECT id, count(DISTINCT address) AS n_addresses, count(value) AS n_payments,
       count(DISTINCT nullif(from_address, '')) AS n_payers, coalesce(sum(value), 0) AS total,
       coalesce(sum(value) FILTER (time < reported), 0) AS total_before_report,
       min(block_timestamp) AS first_paid, max(block_timestamp) AS last_paid
FROM reports LEFT JOIN (FROM valued WHERE value > 0) ON address = to_address GROUP BY id
