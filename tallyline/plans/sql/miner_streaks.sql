WITH counted AS (
    SELECT number, last(miner ORDER BY received_at, line_no) AS miner
    FROM blocks WHERE number IS NOT NULL AND miner <> '' GROUP BY number
)
SELECT min(number) AS first_block, max(number) AS last_block, miner, count(*) AS n_blocks
FROM (SELECT *, number - row_number() OVER (PARTITION BY miner ORDER BY number) AS run FROM counted)
GROUP BY miner, run HAVING count(*) >= 3
