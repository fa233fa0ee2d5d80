WITH paid AS (
    SELECT category, month, time, value
    FROM valued JOIN (SELECT DISTINCT address, category FROM scams) ON address = to_address
    WHERE address <> ''
), calendar AS (
    SELECT category, strftime(unnest((
        SELECT generate_series(date_trunc('month', min(time)), max(time), INTERVAL 1 MONTH)
        FROM paid
    )), '%Y-%m') AS month
    FROM (SELECT DISTINCT category FROM paid)
)
SELECT category, month, count(value) AS n, coalesce(sum(value), 0) AS total,
       sum(total) OVER (PARTITION BY category ORDER BY month) AS total_to_date
FROM calendar LEFT JOIN paid USING (category, month) GROUP BY category, month
