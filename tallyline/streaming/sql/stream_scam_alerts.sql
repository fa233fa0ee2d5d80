SELECT t.line_no, from_address, to_address, value, block_timestamp,
       min(id) AS scam_id, count(DISTINCT id) AS n_ids
FROM valued t JOIN scams ON address = to_address WHERE value > 0 AND address <> '' GROUP BY ALL
