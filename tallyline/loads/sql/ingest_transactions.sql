SELECT line_no, hash, nonce, block_hash, block_number, transaction_index, from_address, to_address,
       value, gas, gas_price, block_timestamp, month
FROM tx WHERE hash <> 'hash'
