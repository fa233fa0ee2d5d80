WITH leaders AS (
    SELECT address FROM valued JOIN contracts ON address = to_address
    GROUP BY address ORDER BY sum(value) DESC, address LIMIT 10
)
SELECT strftime(time, '%m %y') AS month, sum(gas)::DOUBLE / count(*) AS mean_gas
FROM dated JOIN contracts ON address = to_address
WHERE gas IS NOT NULL AND to_address IN (FROM leaders) GROUP BY 1
