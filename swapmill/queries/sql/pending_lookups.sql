SELECT *, (row_number() OVER (PARTITION BY kind ORDER BY lookup_id) + 99) // 100 AS batch_no
FROM (
    SELECT 'gas' AS kind, tx_hash AS lookup_id, count(*) AS swaps
    FROM ${swaps} WHERE tx_hash NOT IN (SELECT tx_hash FROM ${gas}) GROUP BY ALL
    UNION ALL
    SELECT 'code', sender, count(*)
    FROM ${swaps} LEFT JOIN ${stored_labels} ON address = sender
    WHERE address IS NULL OR NOT is_contract GROUP BY ALL
)
