WITH lost AS (
    SELECT f[1] AS address, (max(len(f)) - 5)::INT AS n_methods
    FROM pieces
    WHERE source = 'contracts' AND len(f) > 6 AND f[3] LIKE '"%' AND f[-4] LIKE '%"'
      AND length(line) - length(replace(line, '"', '')) = 2
      AND f[1] NOT IN (SELECT address FROM contracts)
    GROUP BY 1
)
SELECT address, n_methods, count(value) AS n, coalesce(sum(value), 0) AS total
FROM lost LEFT JOIN valued ON address = to_address GROUP BY address, n_methods
