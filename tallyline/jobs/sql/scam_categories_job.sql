SELECT row_number() OVER (ORDER BY sum(value) DESC, category)::INT AS place,
       category, sum(value) AS total
FROM scam_pairs GROUP BY category ORDER BY place LIMIT 5
