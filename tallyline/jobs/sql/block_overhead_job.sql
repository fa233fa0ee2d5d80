SELECT column_name, sum(length(text) - 2)::BIGINT AS chars, count(*) AS row_count
FROM (
    SELECT 'sha3_uncles' AS column_name, sha3_uncles AS text FROM blocks
    UNION ALL SELECT 'logs_bloom', logs_bloom FROM blocks
)
GROUP BY column_name
