WITH counted AS (
    SELECT * FROM valued WHERE hash <> '' AND gas IS NOT NULL AND gas_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY received_at DESC, line_no DESC) = 1
), ins AS (
    SELECT to_address AS address, count(*) AS n, sum(value) AS total FROM counted GROUP BY 1
), outs AS (
    SELECT from_address AS address, count(*) AS n, sum(value) AS total, sum(gas * gas_price) AS fees
    FROM counted GROUP BY 1
)
SELECT address, coalesce(ins.n, 0) AS n_in, coalesce(ins.total, 0) AS received,
       coalesce(outs.n, 0) AS n_out, coalesce(outs.total, 0) AS sent,
       coalesce(fees, 0) AS offered_fees, received - sent AS net
FROM ins FULL JOIN outs USING (address) WHERE address <> ''
