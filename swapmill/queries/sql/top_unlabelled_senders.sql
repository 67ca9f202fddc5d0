SELECT (row_number() OVER (ORDER BY count(*) DESC, sender))::INT AS place, sender, count(*) AS swaps,
       count(DISTINCT origin) AS signers, count(DISTINCT pool_address) AS pool_count,
       max(block_time) AS last_swap, count(*) / (SELECT count(*) FROM raw_swaps) AS swap_share
FROM ${swaps} WHERE sender NOT IN (SELECT address FROM ${stored_labels} WHERE label <> '')
GROUP BY sender QUALIFY place <= 100
