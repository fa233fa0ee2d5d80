WITH nonces AS (
    SELECT from_address AS sender, nonce, count(DISTINCT hash) AS hashes,
           nonce - lag(nonce) OVER (PARTITION BY from_address ORDER BY nonce) AS step
    FROM tx WHERE nonce IS NOT NULL AND from_address <> '' AND hash <> ''
    GROUP BY from_address, nonce
)
SELECT sender, min(nonce) AS min_nonce, max(nonce) AS max_nonce,
       max_nonce - min_nonce + 1 - count(*) AS n_missing, count(*) FILTER (step > 1) AS n_gaps,
       count(*) FILTER (hashes > 1) AS n_conflicts
FROM nonces GROUP BY sender HAVING n_missing > 0 OR n_conflicts > 0
