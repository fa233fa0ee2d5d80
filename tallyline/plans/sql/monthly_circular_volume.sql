WITH RECURSIVE links AS MATERIALIZED (
    SELECT time::DATE AS day, month, from_address AS a, to_address AS b, count(*) AS n,
           sum(value) AS total
    FROM transfers GROUP BY ALL
), reach AS (
    SELECT day, a, b FROM links
    UNION SELECT day, reach.a, links.b FROM reach JOIN links USING (day) WHERE reach.b = links.a
), capped AS (
    SELECT *, true AS lowered FROM links WHERE (day, b, a) IN (SELECT (day, a, b) FROM reach)
    UNION ALL
    SELECT day, month, a, b, n, least(total, got, passed), least(got, passed) < total
    FROM capped
    JOIN (SELECT day, b AS a, sum(total) AS got FROM capped GROUP BY day, b) USING (day, a)
    JOIN (SELECT day, a AS b, sum(total) AS passed FROM capped GROUP BY day, a) USING (day, b)
    WHERE day IN (SELECT day FROM capped WHERE lowered)
), circling AS (
    SELECT day, month, a, b, n, min(total) AS total FROM capped GROUP BY ALL
), members AS (
    SELECT month, sum(n) AS n_circular, least(sum(total), any_value(got)) AS circular_total
    FROM circling
    JOIN (SELECT day, b AS a, sum(total) AS got FROM circling GROUP BY day, b) USING (day, a)
    GROUP BY month, day, a
), months AS (
    SELECT month, sum(n)::BIGINT AS n, sum(total) AS total,
           coalesce(sum(n_circular), 0)::BIGINT AS n_circular,
           coalesce(sum(circular_total), 0) AS circular_total
    FROM (FROM links UNION ALL BY NAME FROM members) GROUP BY month
)
SELECT *, circular_total::DOUBLE / total::DOUBLE AS circular_share FROM months
