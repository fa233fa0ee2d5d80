WITH incoming AS (
    SELECT token, recipient AS holder, count(*) AS n, sum(amount) AS total,
           n - count(amount) AS oversized
    FROM token_transfers GROUP BY ALL
), outgoing AS (
    SELECT token, sender AS holder, count(*) AS n, sum(amount) AS total,
           n - count(amount) AS oversized
    FROM token_transfers GROUP BY ALL
)
SELECT token, holder, coalesce(incoming.n, 0) AS n_in, coalesce(incoming.total, 0) AS received,
       coalesce(outgoing.n, 0) AS n_out, coalesce(outgoing.total, 0) AS sent,
       coalesce(incoming.oversized, 0) + coalesce(outgoing.oversized, 0) AS n_oversized,
       received - sent AS net
FROM incoming FULL JOIN outgoing USING (token, holder)
