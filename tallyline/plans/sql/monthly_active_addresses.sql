WITH active AS (
    SELECT month, date_trunc('month', time) AS start, from_address AS address FROM dated
    UNION SELECT month, date_trunc('month', time), to_address FROM dated
), kinds AS (
    SELECT month,
           NOT EXISTS (FROM active b WHERE b.address = a.address AND b.start < a.start) AS is_new,
           EXISTS (
               FROM active b WHERE b.address = a.address AND b.start + INTERVAL 1 MONTH = a.start
           ) AS is_retained
    FROM active a WHERE address <> ''
)
SELECT month, count(*) AS n_active, count(*) FILTER (is_new) AS n_new,
       count(*) FILTER (is_retained) AS n_retained, n_active - n_new - n_retained AS n_returned
FROM kinds GROUP BY month
