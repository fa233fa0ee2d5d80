SELECT strftime(time, '%m %Y') AS month, count(*) AS n, sum(value) AS total,
       total::DOUBLE / n AS mean_value
FROM valued GROUP BY 1
