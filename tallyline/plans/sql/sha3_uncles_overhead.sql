SELECT 'sha3_uncles' AS column_name, sum(length(sha3_uncles) - 2)::BIGINT AS chars,
       count(*) AS row_count, chars * 4 AS bits,
       count(*) FILTER (length(sha3_uncles) - 2 <> 64) AS off_width, off_width = 0 AS fixed_width
FROM blocks WHERE f[1] <> 'number' HAVING count(*) > 0
