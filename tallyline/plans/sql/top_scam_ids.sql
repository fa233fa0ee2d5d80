SELECT row_number() OVER (ORDER BY sum(value) DESC, id)::INT AS place, id, sum(value) AS total
FROM scam_pairs GROUP BY id ORDER BY place LIMIT 5
