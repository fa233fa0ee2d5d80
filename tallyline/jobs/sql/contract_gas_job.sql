SELECT strftime(time, '%m %y') AS month, sum(gas)::DOUBLE / count(*) AS mean_gas
FROM dated JOIN contracts ON address = to_address
WHERE gas IS NOT NULL GROUP BY 1
