SELECT row_number() OVER (ORDER BY sum(size) DESC, miner) AS place, miner, count(*) AS n_blocks,
       sum(size)::BIGINT AS total, sum(size) / nullif(sum(sum(size)) OVER (), 0) AS share
FROM blocks WHERE size IS NOT NULL GROUP BY miner
