SELECT field_no::INT AS field_no, count(*) FILTER (text = '') AS n_empty,
       count(digits) AS n_integer,
       count(DISTINCT text) AS n_distinct, min(length(text)) AS min_chars,
       max(length(text)) AS max_chars, sum(length(text))::BIGINT AS total_chars
FROM (
    SELECT unnest(range(15)) AS field_no, unnest(f) AS text, unnest(i) AS digits
    FROM tx WHERE hash <> 'hash'
)
GROUP BY field_no
