WITH RECURSIVE counted AS (
    SELECT hash, number, parent_hash FROM blocks WHERE hash <> '' AND number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY received_at DESC, line_no DESC) = 1
), linked AS (
    SELECT b.hash, b.number, p.hash AS parent
    FROM counted b LEFT JOIN counted p ON p.hash = b.parent_hash AND p.number = b.number - 1
), rooted AS (
    SELECT *, hash AS root_hash FROM linked WHERE parent IS NULL
    UNION ALL SELECT l.*, root_hash FROM linked l JOIN rooted r ON l.parent = r.hash
), main AS (
    SELECT first(hash ORDER BY number DESC, hash) AS hash FROM rooted GROUP BY root_hash
    UNION ALL SELECT parent FROM main JOIN linked USING (hash) WHERE parent IS NOT NULL
)
SELECT hash, number AS block_number, root_hash, hash IN (FROM main) AS on_main FROM rooted
