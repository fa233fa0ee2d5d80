SELECT month, n, prices[(n * 10 + 99) // 100] AS p10, prices[(n * 50 + 99) // 100] AS p50,
       prices[(n * 90 + 99) // 100] AS p90, prices[(n * 99 + 99) // 100] AS p99
FROM (
    SELECT month, count(*) AS n, list(gas_price ORDER BY gas_price) AS prices
    FROM dated WHERE gas_price IS NOT NULL GROUP BY month
)
