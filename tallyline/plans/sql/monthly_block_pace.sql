WITH counted AS (
    SELECT * FROM blocks WHERE hash <> '' AND timestamp IS NOT NULL AND difficulty IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY received_at DESC, line_no DESC) = 1
)
SELECT strftime(child.time, '%Y-%m') AS month, count(*) AS n_blocks,
       avg(child.timestamp - parent.timestamp) AS mean_seconds,
       sum(child.difficulty)::DOUBLE / count(*) AS mean_difficulty,
       sum(child.difficulty)::DOUBLE / nullif(sum(child.timestamp - parent.timestamp), 0)
           AS work_per_second
FROM counted child JOIN counted parent ON child.parent_hash = parent.hash GROUP BY 1
