SELECT * FROM (
    SELECT to_address AS address, line_no, 'in' AS direction, hash, from_address AS counterparty,
           value AS amount, block_timestamp
    FROM valued
    UNION ALL
    SELECT from_address, line_no, 'out', hash, to_address, -value, block_timestamp FROM valued
)
WHERE address <> '' AND address IN (FROM watched_addresses)
