WITH ranked AS (
    SELECT month, date_trunc('month', min(time)) AS start, to_address AS address,
           sum(value) AS total,
           row_number() OVER (PARTITION BY month ORDER BY total DESC, to_address) AS place
    FROM valued WHERE to_address <> '' AND to_address IN (SELECT address FROM contracts)
    GROUP BY month, to_address
)
SELECT r.month, r.place, r.address, r.total, earlier.place AS previous_place
FROM ranked r
LEFT JOIN ranked earlier ON earlier.address = r.address
    AND earlier.start + INTERVAL 1 MONTH = r.start
WHERE r.place <= 10
