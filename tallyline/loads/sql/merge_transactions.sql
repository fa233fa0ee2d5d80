SELECT hash, line_no, block_hash, from_address, to_address, value, gas, gas_price, block_timestamp
FROM valued WHERE hash <> '' AND gas IS NOT NULL AND gas_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hash ORDER BY received_at DESC, line_no DESC) = 1
