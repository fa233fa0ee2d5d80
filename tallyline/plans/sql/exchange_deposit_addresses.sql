WITH moves AS (
    SELECT * FROM transfers WHERE hash <> ''
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY received_at DESC, line_no DESC) = 1
), sent AS (
    SELECT from_address AS address, min(to_address) AS collector, sum(value) AS forwarded,
           max(block_timestamp) AS last_sent
    FROM moves GROUP BY 1 HAVING count(DISTINCT to_address) = 1
), forwarders AS (
    SELECT address, collector, count(DISTINCT from_address) AS n_payers, sum(value) AS received,
           forwarded
    FROM sent JOIN moves ON to_address = address
    GROUP BY address, collector, forwarded, last_sent
    HAVING last_sent >= min(block_timestamp) AND NOT bool_or(from_address = collector)
)
SELECT *, count(*) OVER (PARTITION BY collector) AS n_siblings FROM forwarders
WHERE least(forwarded, received)::DOUBLE / greatest(forwarded, received)::DOUBLE >= 0.9
  AND collector NOT IN (SELECT address FROM contracts UNION SELECT address FROM listed)
