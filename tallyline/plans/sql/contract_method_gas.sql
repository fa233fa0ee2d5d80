WITH calls AS (
    SELECT to_address AS address, gas,
           if(regexp_matches(input, '^0x[0-9a-fA-F]{8}'), input[:10], 'none') AS method
    FROM dated
    WHERE gas IS NOT NULL AND to_address <> '' AND to_address IN (SELECT address FROM contracts)
)
SELECT address, method, count(*) AS n, avg(gas) AS mean_gas,
       method <> 'none' AND EXISTS (
           FROM contracts c
           WHERE c.address = calls.address
             AND list_contains(string_split(function_sighashes, ';'), method)
       ) AS declared
FROM calls GROUP BY address, method
