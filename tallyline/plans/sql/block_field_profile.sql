WITH texts AS (
    SELECT generate_subscripts(f, 1) AS place, unnest(f) AS text FROM blocks WHERE f[1] <> 'number'
), distinct_texts AS (
    SELECT place, sum(length(text)) AS once FROM (SELECT DISTINCT * FROM texts) GROUP BY place
)
SELECT (place - 1)::INT AS field_no,
       ['number', 'hash', 'parent_hash', 'nonce', 'sha3_uncles', 'logs_bloom', 'transactions_root',
        'state_root', 'receipts_root', 'miner', 'difficulty', 'total_difficulty', 'size',
        'extra_data', 'gas_limit', 'gas_used', 'timestamp', 'transaction_count',
        'base_fee_per_gas'][place] AS field,
       count(DISTINCT text) AS n_distinct, sum(length(text))::BIGINT AS total_chars,
       (total_chars - once)::BIGINT AS repeated_chars,
       total_chars / nullif(sum(total_chars) OVER (), 0) AS share
FROM texts JOIN distinct_texts USING (place) GROUP BY place, once
