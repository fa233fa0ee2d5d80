WITH RECURSIVE links AS (
    SELECT DISTINCT time::DATE AS day, from_address AS a, to_address AS b FROM transfers
), reach AS (
    FROM links
    UNION SELECT r.day, r.a, l.b FROM reach r JOIN links l ON l.day = r.day AND l.a = r.b
)
SELECT r.day, r.a AS address, min(r.b) AS group_id, count(*) AS group_size
FROM reach r JOIN reach back ON back.day = r.day AND back.a = r.b AND back.b = r.a
GROUP BY r.day, r.a
