SELECT file_name, count(*) AS n_lines, sum(strlen(line))::BIGINT AS bytes_before,
       sum(strlen(array_to_string(f[:4] || f[7:], ',')))::BIGINT AS bytes_after,
       (bytes_before - bytes_after) / bytes_before AS saved_share
FROM blocks GROUP BY file_name
