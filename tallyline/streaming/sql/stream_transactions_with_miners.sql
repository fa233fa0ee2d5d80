SELECT t.line_no, b.line_no AS block_line_no, b.number AS block_number, miner, value
FROM tx t JOIN blocks b ON b.hash = block_hash
WHERE block_hash <> '' AND value IS NOT NULL AND number IS NOT NULL
  AND abs(epoch_us(t.received_at) - epoch_us(b.received_at)) <= 86400000000
