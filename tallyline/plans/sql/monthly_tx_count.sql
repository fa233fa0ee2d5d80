SELECT strftime(time, '%m %Y') AS month, count(*) AS n FROM valued GROUP BY 1
