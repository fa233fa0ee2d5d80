WITH checks AS (
    SELECT * FROM scams QUALIFY line_no = max(line_no) OVER (PARTITION BY id, address, received_at)
), marked AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER pair AS starts
    FROM checks WINDOW pair AS (PARTITION BY id, address ORDER BY received_at)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY id, address ORDER BY received_at) AS period
    FROM marked
)
SELECT id, address, min(received_at) AS valid_from,
       lead(min(received_at)) OVER (PARTITION BY id, address ORDER BY period) AS valid_to,
       status, count(*) AS checks
FROM numbered GROUP BY id, address, period, status
