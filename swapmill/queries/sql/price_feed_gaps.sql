WITH unpriced AS (
    SELECT token_address, block_date, count(*) AS swaps
    FROM (SELECT block_date, unnest(list_distinct([token0, token1])) AS token_address
          FROM ${target_swaps}) traded
    WHERE NOT EXISTS (
        SELECT 1 FROM ${prices} p
        WHERE p.token_address = traded.token_address AND price_date = block_date AND price_usd > 0)
    GROUP BY ALL
)
SELECT token_address, min(block_date) AS first_day, max(block_date) AS last_day,
       count(*) AS days, sum(swaps)::BIGINT AS swaps
FROM (SELECT *, block_date - (row_number() OVER (PARTITION BY token_address ORDER BY block_date))::INT
                    AS gap
      FROM unpriced)
GROUP BY token_address, gap
