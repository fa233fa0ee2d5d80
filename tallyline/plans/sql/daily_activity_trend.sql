WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('day', min(time)), max(time), INTERVAL 1 DAY))::DATE
           AS day
    FROM valued
)
SELECT day, count(*) FILTER (time::DATE = day) AS n, count(value) AS n_week,
       avg(value) AS mean_value_week, count(DISTINCT nullif(from_address, '')) AS senders_week
FROM calendar LEFT JOIN valued ON time::DATE BETWEEN day - 6 AND day GROUP BY day
