SELECT month, count(*) AS n, sum(value) AS total, total::DOUBLE / n AS mean_value,
       count(DISTINCT file_name) AS n_files
FROM valued GROUP BY month
