WITH fill AS (
    SELECT time::DATE AS day, count(*) AS n_blocks, count(*) FILTER (gas_used = 0) AS n_empty,
           sum(gas_used) / nullif(sum(gas_limit), 0) AS fill_share
    FROM blocks WHERE time IS NOT NULL AND gas_used IS NOT NULL AND gas_limit IS NOT NULL GROUP BY 1
), prices AS (
    SELECT time::DATE AS day, count(*) AS n, avg(gas_price) AS mean_gas_price
    FROM dated WHERE gas_price IS NOT NULL GROUP BY 1
)
SELECT day, coalesce(n_blocks, 0) AS n_blocks, coalesce(n_empty, 0) AS n_empty, fill_share,
       coalesce(n, 0) AS n, mean_gas_price
FROM fill FULL JOIN prices USING (day)
