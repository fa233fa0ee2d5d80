SELECT DISTINCT hash, block_hash, from_address, to_address, value, block_timestamp
FROM valued WHERE hash <> ''
