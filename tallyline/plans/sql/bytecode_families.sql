WITH code AS (
    SELECT address, first(bytecode ORDER BY received_at, line_no) AS bytecode
    FROM contracts WHERE address NOT IN ('', 'address') AND bytecode NOT IN ('', '0x')
    GROUP BY address
)
SELECT min(address) AS family, count(DISTINCT address) AS n_contracts,
       length(bytecode) * (n_contracts - 1) AS copied_chars,
       count(value) AS n, coalesce(sum(value), 0) AS total
FROM code LEFT JOIN valued ON address = to_address GROUP BY bytecode HAVING n_contracts > 1
