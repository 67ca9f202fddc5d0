WITH RECURSIVE links AS MATERIALIZED ${private_links},
named AS (SELECT address, label FROM ${stored_labels} WHERE label <> ''),
nearest(node, source, distance) USING KEY (node) AS (
    SELECT address, address, 0 FROM named
    UNION ALL
    SELECT b, min(source), min(distance) + 1 FROM nearest JOIN links ON a = node
    WHERE b NOT IN (SELECT node FROM recurring.nearest) GROUP BY b
)
SELECT node AS address, source AS source_address, distance, label AS suggested_label
FROM nearest JOIN named ON named.address = source WHERE distance > 0
