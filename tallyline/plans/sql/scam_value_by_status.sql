WITH paid AS (
    SELECT month, value, s.line_no IS NOT NULL AS known, coalesce(s.status, '') AS status
    FROM (FROM valued WHERE to_address IN (FROM listed)) t
    LEFT JOIN scams s ON s.address = to_address AND s.received_at <= time
    QUALIFY row_number() OVER (
        PARTITION BY t.line_no ORDER BY s.received_at DESC, s.line_no DESC
    ) = 1
)
SELECT month, known, status, count(*) AS n, sum(value) AS total FROM paid GROUP BY ALL
