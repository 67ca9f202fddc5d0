WITH swaps AS ${swaps}, stored AS (
    SELECT 'before' AS stage, 'tx_gas' AS table_name, tx_hash AS id FROM ${gas}
    UNION ALL SELECT 'before', 'address_labels', address FROM ${stored_labels}
    UNION ALL SELECT 'before', 'token_prices', token_address || ' ' || price_date FROM ${prices}
    UNION ALL SELECT unnest(['before', 'after']), 'raw_swaps', tx_hash || ' ' || log_index FROM swaps
    UNION ALL SELECT 'after', 'swap_facts', tx_hash || ' ' || log_index FROM ${target_swaps}
    UNION ALL SELECT 'after', 'tx_gas', tx_hash FROM ${backfill_gas}
    UNION ALL SELECT 'after', 'address_labels', address FROM ${mark_contracts}
    UNION ALL SELECT 'after', 'token_prices', token_address || ' ' || price_date FROM ${prices}
    WHERE price_date BETWEEN '2024-01-02' AND '2024-01-31'
), names AS (
    SELECT ['raw_swaps', 'swap_facts', 'tx_gas', 'address_labels', 'token_prices'] AS listed
), uses AS (
    SELECT table_name, id, count(*) AS swaps
    FROM (
        SELECT unnest(listed) AS table_name,
               unnest([tx_hash || ' ' || log_index, tx_hash || ' ' || log_index, tx_hash, sender,
                       token0 || ' ' || block_date]) AS id
        FROM swaps, names
    )
    GROUP BY ALL
)
SELECT shown AS stage, table_name, count(id) AS row_count, coalesce(sum(swaps), 0)::BIGINT AS swaps_covered
FROM (VALUES ('before', 'before'), ('after', 'after'), ('repeat', 'after')) stages (shown, stage)
CROSS JOIN (SELECT unnest(listed) AS table_name FROM names)
LEFT JOIN stored USING (stage, table_name)
LEFT JOIN uses USING (table_name, id)
GROUP BY shown, table_name
