WITH receipt AS (
    SELECT * FROM ${receipt_answers}
    QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY fetched_at, gas_used) = 1
), tx AS (
    SELECT * FROM ${transaction_answers}
    QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY fetched_at, gas_price NULLS LAST) = 1
)
SELECT lower(hex(tx_hash)) AS tx_hash, gas_used, gas_price,
       make_timestamp(epoch_us(greatest(receipt.fetched_at, tx.fetched_at))) AS completed_at
FROM receipt JOIN tx USING (tx_hash)
