SELECT * FROM ${stored_labels}
UNION ALL
SELECT *, TIMESTAMP '2024-01-31 02:00:00', TIMESTAMP '2024-01-31 02:00:00'
FROM (VALUES (repeat('11', 20), 'Router A', 'Aggregator', true),
             (repeat('22', 20), 'Router B', 'Aggregator', true),
             (repeat('00', 20), 'Zero address', 'Other', false)) starters(address)
WHERE address NOT IN (SELECT address FROM ${stored_labels})
