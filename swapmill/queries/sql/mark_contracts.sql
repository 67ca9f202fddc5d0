WITH judged AS (
    SELECT address, l.label,
           CASE WHEN v.is_contract THEN 'Contract' ELSE coalesce(l.flow_source, 'EOA') END AS flow_source,
           v.is_contract,
           CASE WHEN l.address IS NULL THEN TIMESTAMP '2024-01-31 02:00:00' ELSE l.created_at END
               AS created_at,
           TIMESTAMP '2024-01-31 02:00:00' AS updated_at
    FROM ${code_verdicts} v LEFT JOIN ${stored_labels} l USING (address)
    WHERE v.address IN (SELECT sender FROM ${swaps}) AND (l.address IS NULL OR NOT l.is_contract)
)
SELECT * FROM judged
UNION ALL
SELECT * FROM ${stored_labels} WHERE address NOT IN (SELECT address FROM judged)
