WITH appeared AS (
    SELECT address, min(block_number) AS first_block
    FROM contracts WHERE address NOT IN ('', 'address') GROUP BY address
)
SELECT address, first_block,
       (SELECT min(timestamp) FROM blocks WHERE number = first_block) AS created_time,
       count(line_no) AS n_calls, count(DISTINCT nullif(from_address, '')) AS n_senders,
       min(block_timestamp) AS first_call, max(block_timestamp) AS last_call
FROM appeared LEFT JOIN dated ON address = to_address GROUP BY address, first_block
