WITH RECURSIVE links AS MATERIALIZED ${private_links},
reached(address, other) AS (
    SELECT a, a FROM links UNION SELECT address, b FROM reached JOIN links ON a = other
)
SELECT address, min(other) AS cluster_address, count(*) AS cluster_size FROM reached GROUP BY address
