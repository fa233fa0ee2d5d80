WITH calls AS (
    SELECT address, value, gas, time FROM dated JOIN contracts ON address = to_address
), leaders AS (
    SELECT address FROM calls WHERE value IS NOT NULL
    GROUP BY address ORDER BY sum(value) DESC, address LIMIT 10
)
SELECT strftime(time, '%m %y') AS month, avg(gas) AS mean_gas_all,
       avg(gas) FILTER (leaders.address IS NOT NULL) AS mean_gas_top,
       mean_gas_top / nullif(mean_gas_all, 0) AS ratio
FROM calls LEFT JOIN leaders USING (address) WHERE gas IS NOT NULL GROUP BY 1
