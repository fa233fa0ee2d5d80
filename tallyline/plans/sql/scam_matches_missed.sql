WITH forms AS (
    SELECT spelling, translate(regexp_replace(spelling, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM (SELECT address AS spelling FROM scams UNION SELECT to_address FROM valued)
), reports AS (
    SELECT plain, count(DISTINCT id) AS n_ids
    FROM scams JOIN forms ON spelling = address WHERE plain <> '' GROUP BY plain
)
SELECT plain AS address, n_ids, count(*) AS n, sum(value) AS total
FROM valued JOIN forms ON spelling = to_address JOIN reports USING (plain)
WHERE gas IS NOT NULL AND to_address NOT IN (SELECT address FROM scams) GROUP BY plain, n_ids
