WITH kinds AS (
    SELECT month, value, CASE
        WHEN to_address = '' THEN 'creation'
        WHEN to_address IN (SELECT address FROM scams) THEN 'scam'
        WHEN to_address IN (SELECT address FROM contracts) THEN 'contract'
        ELSE 'plain'
    END AS kind
    FROM valued
)
SELECT month, kind, count(*) AS n, sum(value) AS total,
       n / sum(n) OVER (PARTITION BY month) AS share
FROM kinds GROUP BY month, kind
