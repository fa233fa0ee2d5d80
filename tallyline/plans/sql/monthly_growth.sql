WITH calendar AS (
    SELECT strftime(unnest(generate_series(date_trunc('month', min(time)), max(time),
           INTERVAL 1 MONTH)),
                    '%Y-%m') AS month
    FROM valued
)
SELECT month, count(value) AS n, coalesce(sum(value), 0) AS total,
       (sum(n) OVER w)::BIGINT AS n_to_date,
       n / nullif(lag(n) OVER w, 0) AS month_ratio, n / nullif(lag(n, 12) OVER w, 0) AS year_ratio
FROM calendar LEFT JOIN valued USING (month) GROUP BY month WINDOW w AS (ORDER BY month)
