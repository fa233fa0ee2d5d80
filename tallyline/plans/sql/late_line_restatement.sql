SELECT month, count(*) AS n, count(*) FILTER (late) AS n_late,
       avg(value) FILTER (NOT late) AS mean_at_close, avg(value) AS mean_final,
       max(epoch(date_trunc('second', received_at))::BIGINT - block_timestamp) AS max_delay_seconds
FROM (SELECT *, received_at >= date_trunc('month', time) + INTERVAL 1 MONTH AS late FROM valued)
GROUP BY month
