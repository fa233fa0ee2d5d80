SELECT id, address, name, category, status,
       min(received_at) OVER (PARTITION BY id, address) AS first_seen, received_at AS last_seen
FROM scams
QUALIFY row_number() OVER (PARTITION BY id, address ORDER BY received_at DESC, line_no DESC) = 1
