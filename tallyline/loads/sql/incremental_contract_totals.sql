SELECT address, count(DISTINCT c.line_no) AS listings, count(DISTINCT t.line_no) AS n,
       sum(value) AS total
FROM valued t JOIN contracts c ON address = to_address GROUP BY address
