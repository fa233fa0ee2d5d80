SELECT number + 1 AS first_missing, next - 1 AS last_missing, next - number - 1 AS n_missing
FROM (
    SELECT number, lead(number) OVER (ORDER BY number) AS next FROM blocks WHERE number IS NOT NULL
)
WHERE next - number > 1
