SELECT id, category, month, count(*) AS n, sum(value) AS total FROM scam_pairs GROUP BY ALL
