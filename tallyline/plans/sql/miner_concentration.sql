WITH counted AS (
    SELECT strftime(time, '%Y-%m') AS month, miner FROM blocks
    WHERE time IS NOT NULL AND miner <> ''
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY received_at DESC, line_no DESC) = 1
), miners AS (
    SELECT month, miner, count(*) AS n, sum(n) OVER (PARTITION BY month) AS n_all,
           sum(n) OVER by_size AS n_so_far, row_number() OVER by_size AS place
    FROM counted GROUP BY month, miner
    WINDOW by_size AS (PARTITION BY month ORDER BY count(*) DESC, miner)
)
SELECT month, sum(n)::BIGINT AS n_blocks, count(*) AS n_miners, arg_min(miner, place) AS top_miner,
       max(n / n_all) AS top_share, sum((n / n_all) ** 2) AS concentration,
       min(place) FILTER (2 * n_so_far > n_all) AS majority_miners
FROM miners GROUP BY month
