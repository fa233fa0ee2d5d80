WITH RECURSIVE trails AS (
    SELECT to_address AS address, 1 AS hops, block_timestamp AS reached
    FROM transfers WHERE from_address IN (FROM listed)
    UNION
    SELECT to_address, hops + 1, block_timestamp
    FROM trails JOIN transfers ON from_address = address AND block_timestamp >= reached
    WHERE hops < 5
)
SELECT address, min(hops) AS hops, min(reached) AS first_reached
FROM trails WHERE address NOT IN (FROM listed) GROUP BY address
