SELECT 'logs_bloom' AS column_name, sum(length(logs_bloom) - 2)::BIGINT AS chars,
       count(*) AS row_count, chars * 4 AS bits,
       count(*) FILTER (length(logs_bloom) - 2 <> 512) AS off_width, off_width = 0 AS fixed_width
FROM blocks WHERE f[1] <> 'number' HAVING count(*) > 0
