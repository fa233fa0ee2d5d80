WITH RECURSIVE ordinary AS (
    SELECT from_address, to_address FROM transfers
    WHERE from_address NOT IN (SELECT address FROM contracts)
      AND to_address NOT IN (SELECT address FROM contracts)
), links AS (
    FROM ordinary UNION SELECT to_address, from_address FROM ordinary
), labels(address, label) USING KEY (address) AS (
    SELECT DISTINCT from_address, from_address FROM links
    UNION ALL
    SELECT to_address, min(news.label)
    FROM labels news JOIN links ON from_address = news.address
    JOIN recurring.labels known ON known.address = to_address
    WHERE news.label < known.label GROUP BY to_address
)
SELECT address, label AS cluster_id, count(*) OVER (PARTITION BY label) AS cluster_size FROM labels
