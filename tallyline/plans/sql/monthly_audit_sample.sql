SELECT month, min(line_no) AS line_no, sha256(line) AS digest, line
FROM dated GROUP BY month, line
QUALIFY row_number() OVER (PARTITION BY month ORDER BY sha256(line)) <= 10
