SELECT to_address AS address, count(*) AS n, count(DISTINCT from_address) AS n_sources,
       sum(value) AS total, total::DOUBLE / income::DOUBLE AS income_share
FROM (SELECT *, sum(value) OVER (PARTITION BY to_address) AS income FROM valued WHERE value > 0)
WHERE to_address <> '' AND from_address IN (FROM listed) AND to_address NOT IN (FROM listed)
GROUP BY to_address, income
