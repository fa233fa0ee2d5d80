SELECT line_no, number AS block_number, hash, parent_hash, sha3_uncles, logs_bloom, miner,
       total_difficulty, size, gas_limit, gas_used, timestamp AS block_timestamp, transaction_count
FROM blocks WHERE f[1] <> 'number'
