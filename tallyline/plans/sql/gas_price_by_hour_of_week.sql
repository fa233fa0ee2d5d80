SELECT year(time)::INT AS year, isodow(time)::INT AS weekday, hour(time)::INT AS hour,
       count(*) AS n,
       avg(gas_price) AS mean_gas_price,
       mean_gas_price / nullif(min(year_mean), 0) AS relative_price
FROM (
    SELECT *, avg(gas_price) OVER (PARTITION BY year(time)) AS year_mean
    FROM dated WHERE gas_price IS NOT NULL
)
GROUP BY 1, 2, 3
