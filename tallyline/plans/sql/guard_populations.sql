SELECT l.file_name, count(*) AS n_lines, count(t.line_no) AS n_shaped,
       count(value) FILTER (time IS NOT NULL) AS n_value,
       count(gas) FILTER (time IS NOT NULL) AS n_gas,
       count(gas_price) FILTER (time IS NOT NULL) AS n_price,
       count(value) FILTER (time IS NOT NULL AND gas IS NOT NULL) AS n_scam
FROM transaction_lines l LEFT JOIN tx t USING (line_no) GROUP BY l.file_name
