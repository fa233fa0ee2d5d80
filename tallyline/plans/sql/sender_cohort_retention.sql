WITH aged AS (
    SELECT from_address, strftime(began, '%Y-%m') AS cohort,
           date_diff('month', began, time)::INT AS months_after
    FROM (SELECT *, min(time) OVER (PARTITION BY from_address) AS began FROM dated)
    WHERE from_address <> ''
), sizes AS (
    SELECT cohort, count(DISTINCT from_address) AS size FROM aged GROUP BY cohort
)
SELECT cohort, months_after, count(DISTINCT from_address) AS n_senders,
       n_senders / size AS retention
FROM aged JOIN sizes USING (cohort) GROUP BY cohort, months_after, size
