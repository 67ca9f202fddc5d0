-- The feed's events in scope, each once. args is null unless params is a JSON object.
SELECT DISTINCT event_name, make_timestamp(epoch_us(block_time)) AS block_time, block_number,
       lower(hex(tx_hash)) AS tx_hash, log_index, lower(hex(pool_address)) AS pool_address,
       lower(hex(origin)) AS origin, params,
       CASE WHEN json_type(try_cast(params AS JSON)) = 'OBJECT' THEN params END AS args
FROM pool_events
WHERE chain_id = 130 AND hex(contract) = repeat('A1', 20) AND block_number >= 1000000
