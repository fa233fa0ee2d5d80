WITH calls AS (SELECT address, value, gas, time FROM dated JOIN contracts ON address = to_address)
SELECT 'monthly_transactions_job' AS job, 'n' AS result, strftime(time, '%m %Y') AS label,
       count(*)::DOUBLE AS measure
FROM valued GROUP BY 3
UNION ALL
SELECT 'monthly_transactions_job', 'mean_value', strftime(time, '%m %Y'), avg(value)
FROM valued GROUP BY 3
UNION ALL (
    SELECT 'top_contracts_job', 'main', address, sum(value)::DOUBLE FROM calls
    WHERE value IS NOT NULL GROUP BY address ORDER BY sum(value) DESC, address LIMIT 10
)
UNION ALL (
    SELECT 'top_miners_job', 'main', miner, sum(size)::DOUBLE FROM blocks
    WHERE size IS NOT NULL GROUP BY miner ORDER BY sum(size) DESC, miner LIMIT 10
)
UNION ALL
SELECT 'monthly_gas_price_job', 'main', strftime(time, '%m %Y'), avg(gas_price)
FROM dated WHERE gas_price IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'contract_gas_job', 'main', strftime(time, '%m %y'), avg(gas)
FROM calls WHERE gas IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'watched_contract_gas_job', 'main', strftime(time, '%m %y'), avg(gas)
FROM calls WHERE gas IS NOT NULL AND address IN (FROM watched_addresses) GROUP BY 3
UNION ALL (
    SELECT 'scam_report_job', 'top_ids', id::VARCHAR, sum(value)::DOUBLE FROM scam_pairs
    GROUP BY id ORDER BY sum(value) DESC, id LIMIT 5
)
UNION ALL
SELECT 'scam_report_job', category, strftime(time, '%m %y'), sum(value)::DOUBLE
FROM scam_pairs WHERE category IN ('Scamming', 'Phishing', 'Fake ICO') GROUP BY 2, 3
UNION ALL (
    SELECT 'scam_categories_job', 'main', category, sum(value)::DOUBLE FROM scam_pairs
    GROUP BY category ORDER BY sum(value) DESC, category LIMIT 5
)
UNION ALL
SELECT 'block_overhead_job', 'sha3_uncles', 'sha3_uncles', sum(length(sha3_uncles) - 2)::DOUBLE
FROM blocks HAVING count(*) > 0
UNION ALL
SELECT 'block_overhead_job', 'logs_bloom', 'logs_bloom', sum(length(logs_bloom) - 2)::DOUBLE
FROM blocks HAVING count(*) > 0
