WITH coded AS (
    SELECT * FROM contracts WHERE address NOT IN ('', 'address') AND bytecode NOT IN ('', '0x')
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY received_at, line_no) = 1
), created AS (
    SELECT address, bytecode, min(from_address) AS creator
    FROM coded JOIN tx ON input = bytecode AND tx.block_number = coded.block_number
    WHERE to_address = '' AND from_address <> ''
    GROUP BY address, bytecode HAVING count(DISTINCT from_address) = 1
)
SELECT creator, count(DISTINCT address) AS n_contracts, count(DISTINCT bytecode) AS n_codes,
       count(value) AS n, coalesce(sum(value), 0) AS total
FROM created LEFT JOIN valued ON to_address = address GROUP BY creator
