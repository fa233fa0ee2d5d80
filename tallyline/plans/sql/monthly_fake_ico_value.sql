SELECT strftime(time, '%m %y') AS month, sum(value) AS total
FROM scam_pairs WHERE category = 'Fake ICO' GROUP BY 1 ORDER BY 1
