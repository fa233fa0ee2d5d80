SELECT row_number() OVER (ORDER BY sum(size) DESC, miner)::INT AS place,
       miner, sum(size)::BIGINT AS total
FROM blocks WHERE size IS NOT NULL
GROUP BY miner ORDER BY place LIMIT 10
