WITH moves AS MATERIALIZED (
    SELECT month, from_address, to_address, value, block_timestamp AS time,
           row_number() OVER (ORDER BY block_timestamp, transaction_index, hash) AS turn
    FROM (
        SELECT * FROM transfers WHERE hash <> '' AND transaction_index IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY hash ORDER BY received_at DESC, line_no DESC) = 1
    )
), entries AS (
    SELECT *, sum(greatest(change, 0)) OVER so_far AS received,
           sum(greatest(-change, 0)) OVER so_far AS sent
    FROM (
        SELECT to_address AS address, turn, time, month, value AS change FROM moves
        UNION ALL SELECT from_address, turn, time, month, -value FROM moves
    )
    WINDOW so_far AS (PARTITION BY address ORDER BY turn)
), used AS (
    SELECT *, sent - max(greatest(sent - received, 0)) OVER (PARTITION BY address ORDER BY turn)
           AS high
    FROM entries WHERE change < 0
), spends AS (
    SELECT *, lag(high, 1, 0) OVER (PARTITION BY address ORDER BY turn) AS low FROM used
), parts AS (
    SELECT spends.month, spends.time - lots.time AS seconds,
           least(high, lots.received) - greatest(low, lots.received - lots.change) AS part
    FROM spends JOIN entries lots USING (address)
    WHERE lots.change > 0 AND lots.received > low AND lots.received - lots.change < high
)
SELECT month, total, coalesce(sum(part), 0) AS covered,
       coalesce(sum(part) FILTER (seconds >= 365 * 86400), 0) AS dormant,
       sum(part::DOUBLE * seconds) / nullif(covered, 0)::DOUBLE / 86400 AS mean_days
FROM (SELECT month, sum(value) AS total FROM moves GROUP BY month) LEFT JOIN parts USING (month)
GROUP BY month, total
