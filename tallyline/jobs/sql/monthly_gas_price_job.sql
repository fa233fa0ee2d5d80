SELECT strftime(time, '%m %Y') AS month, sum(gas_price)::DOUBLE / count(*) AS mean_gas_price
FROM dated WHERE gas_price IS NOT NULL GROUP BY 1
