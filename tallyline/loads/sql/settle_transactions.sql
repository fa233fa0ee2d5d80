SELECT hash, line_no, block_hash, block_timestamp,
       CASE status WHEN 1 THEN 'succeeded' WHEN 0 THEN 'failed' ELSE 'unconfirmed' END AS outcome,
       gas_used, gas_used * gas_price AS fee, value * status AS moved,
       CASE WHEN status = 1 THEN nullif(contract_address, '') END AS created_contract
FROM valued LEFT JOIN receipts USING (hash, block_hash)
WHERE hash <> '' AND gas_price IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY hash ORDER BY status IS NULL, received_at DESC, line_no DESC
) = 1
