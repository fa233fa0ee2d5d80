WITH owners AS (
    SELECT address, arg_max(owner, entry_no) AS owner FROM address_owners WHERE owner <> ''
    GROUP BY address
), settled AS (
    SELECT * FROM valued JOIN receipts USING (hash, block_hash)
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY received_at DESC, line_no DESC) = 1
), flows AS (
    SELECT month, coalesce(a.owner, '') AS from_owner, coalesce(b.owner, '') AS to_owner,
           count(*) AS n, sum(value) AS total
    FROM settled
    LEFT JOIN owners a ON a.address = from_address LEFT JOIN owners b ON b.address = to_address
    WHERE status = 1 AND value > 0 AND from_address <> '' AND to_address <> ''
      AND from_address <> to_address
    GROUP BY ALL
)
SELECT flows.*, flows.total - coalesce(back.total, 0) AS net
FROM flows LEFT JOIN flows back
  ON (back.month, back.from_owner, back.to_owner) = (flows.month, flows.to_owner, flows.from_owner)
