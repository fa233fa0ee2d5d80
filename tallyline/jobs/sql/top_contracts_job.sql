SELECT row_number() OVER (ORDER BY sum(value) DESC, address)::INT AS place,
       address, sum(value) AS total
FROM valued JOIN contracts ON address = to_address
GROUP BY address ORDER BY place LIMIT 10
