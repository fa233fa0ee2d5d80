WITH RECURSIVE reports AS (
    SELECT DISTINCT id, address FROM scams WHERE address <> ''
), reach AS (
    SELECT id, id AS other FROM reports
    UNION
    SELECT r.id, b.id
    FROM reach r JOIN reports a ON a.id = r.other JOIN reports b ON b.address = a.address
), members AS (
    SELECT campaign_id, id, address
    FROM (SELECT id, min(other) AS campaign_id FROM reach GROUP BY id) JOIN reports USING (id)
), takings AS (
    SELECT campaign_id, count(value) AS n, coalesce(sum(value), 0) AS total
    FROM (SELECT DISTINCT campaign_id, address FROM members)
    LEFT JOIN valued ON address = to_address
    GROUP BY campaign_id
)
SELECT campaign_id, count(DISTINCT id) AS n_ids, count(DISTINCT address) AS n_addresses, n, total
FROM members JOIN takings USING (campaign_id) GROUP BY ALL
