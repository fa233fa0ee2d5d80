-- The lines of each export that have its width. f holds the fields, counted from 1, and i holds
-- the digits of those that are integers and null for the others.
WITH pieces AS NOT MATERIALIZED (
    SELECT *, [nullif(regexp_extract(x, '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1), '') FOR x IN f]
           AS i
    FROM (
        SELECT *, string_split(coalesce(line, ''), ',') AS f
        FROM (
            SELECT 'transactions' AS source, 15 AS width, * FROM transaction_lines
            UNION ALL SELECT 'blocks', 19, * FROM block_lines
            UNION ALL SELECT 'contracts', 6, * FROM contract_lines
            UNION ALL SELECT 'scams', 8, * FROM scam_lines
            UNION ALL SELECT 'receipts', 5, * FROM receipt_lines
        )
    )
), tx AS (
    SELECT line_no, file_name, received_at, line, f, i,
           f[1] AS hash, i[2]::BIGINT AS nonce, f[3] AS block_hash, i[4]::BIGINT AS block_number,
           i[5]::BIGINT AS transaction_index, f[6] AS from_address, f[7] AS to_address,
           i[8]::DECIMAL(38, 0) AS value, i[9]::BIGINT AS gas, i[10]::DECIMAL(38, 0) AS gas_price,
           f[11] AS input, i[12]::BIGINT AS block_timestamp,
           make_timestamp(block_timestamp * 1000000) AS time, strftime(time, '%Y-%m') AS month
    FROM pieces WHERE source = 'transactions' AND len(f) = width
), blocks AS (
    SELECT line_no, file_name, received_at, line, f,
           i[1]::BIGINT AS number, f[2] AS hash, f[3] AS parent_hash, f[5] AS sha3_uncles,
           f[6] AS logs_bloom, f[10] AS miner, i[11]::DECIMAL(38, 0) AS difficulty,
           i[12]::DECIMAL(38, 0) AS total_difficulty,
           i[13]::BIGINT AS size, i[15]::BIGINT AS gas_limit, i[16]::BIGINT AS gas_used,
           i[17]::BIGINT AS timestamp, i[18]::BIGINT AS transaction_count,
           make_timestamp(timestamp * 1000000) AS time
    FROM pieces WHERE source = 'blocks' AND len(f) = width
), contracts AS (
    SELECT line_no, received_at, f[1] AS address, f[2] AS bytecode, f[3] AS function_sighashes,
           f[4] AS is_token, f[5] AS is_collectible, i[6]::BIGINT AS block_number
    FROM pieces WHERE source = 'contracts' AND len(f) = width
), scams AS (
    SELECT line_no, received_at, i[1]::BIGINT AS id, f[2] AS name, f[5] AS category,
           f[7] AS address, f[8] AS status
    FROM pieces WHERE source = 'scams' AND len(f) = width AND i[1] IS NOT NULL
), dated AS (
    SELECT * FROM tx WHERE block_timestamp IS NOT NULL
), valued AS (
    SELECT * FROM dated WHERE value IS NOT NULL
), transfers AS (
    SELECT * FROM valued
    WHERE value > 0 AND from_address <> '' AND to_address <> '' AND from_address <> to_address
), listed AS (
    SELECT DISTINCT address FROM scams WHERE address <> ''
), scam_pairs AS (
    SELECT id, category, value, time, month
    FROM valued JOIN scams ON address = to_address WHERE gas IS NOT NULL
), token_calls AS (
    SELECT * FROM dated
    WHERE regexp_full_match(input, '0x[[:xdigit:]]{8}0{24}[[:xdigit:]]{104}')
      AND hash <> '' AND from_address <> '' AND to_address <> ''
      AND to_address IN (SELECT address FROM contracts WHERE is_token = 'True')
      AND lower(input[:10]) IN (
          SELECT lower(method) FROM method_signatures WHERE signature = 'transfer(address,uint256)'
      )
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY received_at DESC, line_no DESC) = 1
), token_transfers AS (
    SELECT to_address AS token, from_address AS sender, '0x' || input[35:74] AS recipient, month,
           try_cast(CASE WHEN input[75:106] = repeat('0', 32)
               THEN (('0x' || input[107:122])::UBIGINT::UHUGEINT << 64)
                    + ('0x' || input[123:138])::UBIGINT
           END::VARCHAR AS DECIMAL(38, 0)) AS amount
    FROM token_calls
), receipts AS (
    SELECT f[1] AS hash, f[2] AS block_hash, i[3]::BIGINT AS gas_used, i[4]::BIGINT AS status,
           f[5] AS contract_address
    FROM pieces
    WHERE source = 'receipts' AND len(f) = width AND f[1] <> '' AND i[3] IS NOT NULL
      AND try_cast(i[4] AS BIGINT) IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY f[1], f[2] ORDER BY received_at DESC, line_no DESC) = 1
)
