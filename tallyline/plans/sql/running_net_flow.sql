WITH counted AS (
    SELECT * FROM valued WHERE hash <> ''
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY received_at DESC, line_no DESC) = 1
), sides AS (
    SELECT to_address AS address, line_no, block_timestamp, value FROM counted
    UNION ALL SELECT from_address, line_no, block_timestamp, -value FROM counted
)
SELECT address, line_no, block_timestamp, sum(value) AS delta,
       sum(delta) OVER (PARTITION BY address ORDER BY block_timestamp, line_no) AS running_net
FROM sides WHERE address <> '' GROUP BY address, line_no, block_timestamp
