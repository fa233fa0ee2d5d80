SELECT t.line_no, t.from_address AS sender, t.to_address AS recipient, t.value,
       r.line_no AS return_line_no, r.block_timestamp - t.block_timestamp AS seconds_later
FROM transfers t
JOIN transfers r ON r.from_address = t.to_address AND r.to_address = t.from_address
    AND r.value = t.value
WHERE seconds_later BETWEEN 0 AND 86400
QUALIFY row_number() OVER (PARTITION BY t.line_no ORDER BY r.block_timestamp, r.line_no) = 1
