WITH repeated AS (
    SELECT source, address, count(*) AS listings
    FROM (
        SELECT 'contracts' AS source, address FROM contracts
        UNION ALL SELECT 'scams', address FROM scams
    )
    GROUP BY ALL HAVING count(*) > 1
)
SELECT source, address, listings, count(*) AS n, sum(value) AS total,
       total * (listings - 1) AS excess
FROM repeated JOIN valued ON address = to_address
WHERE source = 'contracts' OR gas IS NOT NULL GROUP BY source, address, listings
