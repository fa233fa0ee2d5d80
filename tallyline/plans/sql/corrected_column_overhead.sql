SELECT column_name, sum(length(text) - 2)::BIGINT AS chars, count(*) AS row_count,
       chars * 4 AS bits,
       count(*) FILTER (length(text) - 2 <> expected) AS off_width, off_width = 0 AS fixed_width
FROM (
    SELECT f, 'sha3_uncles' AS column_name, sha3_uncles AS text, 64 AS expected FROM blocks
    UNION ALL SELECT f, 'logs_bloom', logs_bloom, 512 FROM blocks
)
WHERE f[1] <> 'number' GROUP BY column_name
