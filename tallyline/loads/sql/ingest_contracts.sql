SELECT address, count(*) AS listings, min(block_number) AS first_block,
       last(length(bytecode) ORDER BY received_at, line_no) AS code_chars,
       CASE last(is_token ORDER BY received_at, line_no)
           WHEN 'True' THEN true WHEN 'False' THEN false
       END AS is_token
FROM contracts WHERE address <> 'address' GROUP BY address
