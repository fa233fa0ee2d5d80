WITH RECURSIVE links AS (
    SELECT from_address, to_address, count(*) OVER (PARTITION BY from_address) AS out_degree
    FROM (SELECT DISTINCT from_address, to_address FROM transfers)
), nodes AS (
    SELECT address, count(*) OVER () AS n,
           address NOT IN (SELECT from_address FROM links) AS is_sink
    FROM (SELECT from_address AS address FROM links UNION SELECT to_address FROM links)
), scores AS (
    SELECT 0 AS step, address, n, is_sink, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, address, n, is_sink,
           0.15::DOUBLE / n + 0.85 * (coalesce(inflow, 0) + sum(if(is_sink, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT to_address, sum(score / out_degree) AS inflow
        FROM scores JOIN links ON from_address = address GROUP BY to_address
    ) ON to_address = address
    WHERE step < 20
)
SELECT address, score FROM scores WHERE step = 20
