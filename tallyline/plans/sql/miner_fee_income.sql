WITH miners AS (
    SELECT hash AS block_hash, last(miner ORDER BY received_at, line_no) AS miner
    FROM blocks WHERE f[1] <> 'number' GROUP BY hash
)
SELECT month, miner, count(*) AS n, count(DISTINCT block_hash) AS n_blocks,
       sum(gas * gas_price) AS offered_fees
FROM dated JOIN miners USING (block_hash)
WHERE gas IS NOT NULL AND gas_price IS NOT NULL GROUP BY month, miner
