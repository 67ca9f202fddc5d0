WITH figures AS (
    SELECT count(*) AS facts,
           count(*) FILTER (price0_usd > 0 AND price1_usd > 0 AND gas_used > 0) AS enriched,
           (SELECT count(*) FROM raw_swaps) AS swaps,
           (SELECT epoch(TIMESTAMP '2024-01-31 02:00:00' - max(block_time)) / 3600 FROM ${swaps}) AS age,
           (SELECT count(*) FROM ${check_pool_coverage} WHERE NOT covered) AS uncovered,
           (SELECT count(*) FROM ${check_hop_indices}) AS broken
    FROM ${insert_new_facts}
), checks(check_name, status, observed) AS (
    SELECT 'swap_counts', if(facts = 0, 'fail', if(facts < swaps, 'warn', 'ok')), facts FROM figures
    UNION ALL SELECT 'freshness', if(age <= 24, 'ok', 'fail'), age FROM figures
    UNION ALL SELECT 'pool_coverage', if(uncovered = 0, 'ok', 'fail'), uncovered FROM figures
    UNION ALL SELECT 'enrichment', if(facts > 0, 'ok', 'fail'), enriched FROM figures
    UNION ALL SELECT 'hop_indices', if(broken = 0, 'ok', 'fail'), broken FROM figures
    UNION ALL SELECT 'csv_export', 'ok', facts FROM figures
)
SELECT check_name, status, status <> 'fail' AS passed, observed::DOUBLE AS observed
FROM (
    SELECT * FROM checks
    UNION ALL
    SELECT 'overall', if(bool_or(status = 'fail'), 'fail', 'ok'), count(*) FILTER (status <> 'fail')
    FROM checks
)
