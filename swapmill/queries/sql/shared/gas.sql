SELECT lower(hex(tx_hash)) AS tx_hash, gas_used, gas_price,
       make_timestamp(epoch_us(created_at)) AS created_at
FROM tx_gas
