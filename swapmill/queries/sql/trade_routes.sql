WITH legs AS (
    SELECT tx_hash, log_index, if(amount0 > 0, token0, token1) AS paid,
           if(amount0 > 0, token1, token0) AS taken,
           greatest(amount0, amount1) AS amount_in, -least(amount0, amount1) AS amount_out,
           paid IS DISTINCT FROM lag(taken) OVER (PARTITION BY tx_hash ORDER BY log_index) AS starts
    FROM ${swaps} WHERE rate IS NOT NULL
)
SELECT tx_hash, route_no::INT AS route_no, count(*)::INT AS hops,
       first(paid ORDER BY log_index) || '>' || string_agg(taken, '>' ORDER BY log_index) AS token_path,
       first(amount_in ORDER BY log_index)::VARCHAR AS amount_in,
       last(amount_out ORDER BY log_index)::VARCHAR AS amount_out
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY tx_hash ORDER BY log_index) AS route_no FROM legs)
GROUP BY tx_hash, route_no
