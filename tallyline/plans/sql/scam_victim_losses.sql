WITH losses AS (
    SELECT from_address AS victim, count(*) AS n_payments,
           count(DISTINCT to_address) AS n_scam_addresses, sum(value) AS lost,
           min(block_timestamp) AS first_paid
    FROM transfers WHERE to_address IN (FROM listed) AND from_address NOT IN (FROM listed)
    GROUP BY 1
)
SELECT victim, n_payments, n_scam_addresses, lost, (
    SELECT coalesce(sum(value), 0) FROM transfers
    WHERE to_address = victim AND block_timestamp >= first_paid AND from_address IN (FROM listed)
) AS paid_back
FROM losses
