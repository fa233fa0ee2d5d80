WITH used AS (
    SELECT *, sum(gas) OVER () AS all_gas FROM dated WHERE gas IS NOT NULL AND gas_price IS NOT NULL
)
SELECT row_number() OVER (ORDER BY sum(gas) DESC, to_address)::INT AS place, to_address AS address,
       count(*) AS n, sum(gas)::BIGINT AS total_gas, sum(gas * gas_price) AS offered_fees,
       sum(gas) / nullif(all_gas, 0) AS gas_share
FROM used WHERE to_address <> '' AND to_address IN (SELECT address FROM contracts)
GROUP BY to_address, all_gas ORDER BY place LIMIT 10
