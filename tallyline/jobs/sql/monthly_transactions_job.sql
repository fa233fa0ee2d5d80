SELECT strftime(time, '%m %Y') AS month, count(*) AS n, sum(value)::DOUBLE / count(*) AS mean_value
FROM valued GROUP BY 1
