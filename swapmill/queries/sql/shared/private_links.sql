-- The links between private senders and their signers, in both directions.
WITH uses AS (
    SELECT sender, origin FROM ${swaps}
    WHERE sender <> origin
      AND sender IN (SELECT sender FROM ${swaps} GROUP BY ALL HAVING count(DISTINCT origin) <= 10)
      AND sender NOT IN (SELECT address FROM ${stored_labels} WHERE flow_source = 'Aggregator')
)
SELECT sender AS a, origin AS b FROM uses UNION SELECT origin, sender FROM uses
