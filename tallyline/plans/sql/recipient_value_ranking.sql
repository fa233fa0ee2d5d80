SELECT row_number() OVER w AS place, address, total, sum(total) OVER w AS running_total,
       running_total::DOUBLE / nullif(sum(total) OVER (), 0)::DOUBLE AS running_share
FROM (
    SELECT to_address AS address, sum(value) AS total FROM valued WHERE to_address <> '' GROUP BY 1
)
WINDOW w AS (ORDER BY total DESC, address)
