WITH declarations AS (
    SELECT hash AS block_hash, last(transaction_count ORDER BY received_at, line_no) AS declared
    FROM blocks WHERE transaction_count IS NOT NULL GROUP BY hash
), deliveries AS (
    SELECT block_hash, count(DISTINCT hash) AS n FROM tx WHERE hash NOT IN ('', 'hash') GROUP BY 1
)
SELECT block_hash, declared, coalesce(n, 0) AS found,
       CASE
           WHEN declared IS NULL THEN 'no_block'
           WHEN found < declared THEN 'too_few'
           WHEN found > declared THEN 'too_many'
       END AS status
FROM declarations FULL JOIN deliveries USING (block_hash) WHERE status IS NOT NULL
