SELECT window_start, count(*) AS n, avg(gas_price) AS mean_gas_price,
       max(gas_price) AS max_gas_price
FROM (
    SELECT gas_price, (floor(block_timestamp / 900)::BIGINT - unnest(range(4))) * 900
           AS window_start
    FROM dated WHERE gas_price IS NOT NULL
)
GROUP BY window_start
