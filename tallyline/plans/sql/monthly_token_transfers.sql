SELECT token, month, count(*) AS n, count(*) - count(amount) AS n_oversized,
       coalesce(sum(amount), 0) AS total, count(DISTINCT sender) AS n_senders,
       count(DISTINCT recipient) AS n_recipients
FROM token_transfers GROUP BY token, month
