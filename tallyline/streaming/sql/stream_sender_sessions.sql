WITH marked AS (
    SELECT *, coalesce(block_timestamp - lag(block_timestamp) OVER w > 1800, true) AS starts
    FROM valued WHERE from_address <> '' WINDOW w AS (PARTITION BY from_address ORDER BY time)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY from_address ORDER BY time) AS session FROM marked
)
SELECT from_address AS sender, min(block_timestamp) AS first_time,
       max(block_timestamp) AS last_time,
       count(*) AS n, sum(value) AS total
FROM numbered GROUP BY from_address, session
