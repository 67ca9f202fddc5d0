SELECT * FROM ${stored_labels}
UNION ALL
SELECT address, label, flow_source, is_contract,
       TIMESTAMP '2024-01-31 02:00:00', TIMESTAMP '2024-01-31 02:00:00'
FROM ${read_labels_csv}
WHERE status = 'accepted' AND address NOT IN (SELECT address FROM ${stored_labels})
