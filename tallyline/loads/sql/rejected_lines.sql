WITH checked AS (
    SELECT *, CASE source
        WHEN 'transactions' THEN concat_ws(',',
            if(i[8] IS NULL, 'value', NULL), if(i[9] IS NULL, 'gas', NULL),
            if(i[10] IS NULL, 'gas_price', NULL), if(i[12] IS NULL, 'block_timestamp', NULL))
        WHEN 'blocks' THEN if(i[13] IS NULL, 'size', '')
        WHEN 'scams' THEN if(i[1] IS NULL, 'id', '')
    END AS failing
    FROM pieces
)
SELECT source, line_no, len(f)::INT AS n_fields,
       CASE
           WHEN coalesce(line, '') = '' THEN 'blank'
           WHEN len(f) < width THEN 'short'
           WHEN len(f) > width THEN 'long'
           WHEN f[1] = CASE source
               WHEN 'transactions' THEN 'hash' WHEN 'blocks' THEN 'number'
               WHEN 'contracts' THEN 'address' ELSE 'id'
           END THEN 'header'
           WHEN failing <> '' THEN 'bad_number'
       END AS reason,
       if(reason = 'bad_number', failing, NULL) AS bad_fields, line
FROM checked WHERE reason IS NOT NULL AND source <> 'receipts'
