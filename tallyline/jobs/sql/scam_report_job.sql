(
    SELECT 'top_ids' AS report, id::VARCHAR AS label,
           row_number() OVER (ORDER BY sum(value) DESC, id)::INT AS place, sum(value) AS total
    FROM scam_pairs GROUP BY id ORDER BY place LIMIT 5
)
UNION ALL
SELECT category, label, row_number() OVER (PARTITION BY category ORDER BY label)::INT, sum(value)
FROM (SELECT *, strftime(time, '%m %y') AS label FROM scam_pairs)
WHERE category IN ('Scamming', 'Phishing', 'Fake ICO') GROUP BY category, label
