SELECT * FROM ${gas}
UNION ALL
SELECT tx_hash, gas_used, gas_price, TIMESTAMP '2024-01-31 02:00:00'
FROM ${stream_match_gas}
WHERE tx_hash IN (SELECT tx_hash FROM ${swaps}) AND tx_hash NOT IN (SELECT tx_hash FROM ${gas})
