SELECT sender AS trader, token_address, block_date, (-sum(amount))::VARCHAR AS net_flow,
       (-sum(sum(amount)) OVER (PARTITION BY sender, token_address ORDER BY block_date))::VARCHAR
           AS holding
FROM (SELECT sender, block_date, unnest([token0, token1]) AS token_address,
             unnest([amount0, amount1]) AS amount
      FROM ${swaps})
GROUP BY sender, token_address, block_date
