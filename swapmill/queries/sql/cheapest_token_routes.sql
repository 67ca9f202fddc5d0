WITH RECURSIVE usable AS (
    SELECT token0, token1, fee_bps FROM ${pool_list}
    UNION ALL SELECT token0, token1, fee_bps FROM ${new_pool_launches} WHERE NOT listed
), edges AS MATERIALIZED (
    SELECT unnest([token0, token1]) AS a, unnest([token1, token0]) AS b, fee_bps
    FROM usable WHERE fee_bps >= 0
), best(source, token, fee, hops) USING KEY (source, token) AS (
    SELECT DISTINCT token, token, 0::BIGINT, 0
    FROM (SELECT unnest([token0, token1]) AS token FROM ${pool_list} WHERE is_target)
    UNION ALL
    SELECT p.source, b, p.fee + fee_bps AS total, p.hops + 1
    FROM best p JOIN edges ON a = p.token
    LEFT JOIN recurring.best known ON known.source = p.source AND known.token = b
    WHERE known.fee IS NULL OR (total, p.hops + 1) < (known.fee, known.hops)
    QUALIFY row_number() OVER (PARTITION BY p.source, b ORDER BY total, p.hops) = 1
)
SELECT source AS source_token, token AS token_address, fee AS total_fee_bps, hops
FROM best WHERE source <> token
