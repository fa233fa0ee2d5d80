SELECT strftime(time, '%m %Y') AS month, sum(value)::DOUBLE / count(*) AS mean_value
FROM valued GROUP BY 1
