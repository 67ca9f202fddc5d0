SELECT response_id, item_no::INT AS item_no, item ->> 'block_time' AS block_time,
       item ->> 'tx_hash' AS tx_hash, try_cast(item ->> 'log_index' AS INT) AS log_index,
       item ->> 'pool_address' AS pool_address, item ->> 'token0' AS token0,
       item ->> 'token1' AS token1, item ->> 'amount0' AS amount0, item ->> 'amount1' AS amount1,
       item ->> 'sender' AS sender
FROM (
    SELECT response_id, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
    FROM (
        SELECT response_id, json_extract(doc, '$.data.swaps[*]') AS items
        FROM (SELECT response_id, try_cast(body AS JSON) AS doc FROM swaps_json)
        WHERE NOT list_contains(json_keys(doc), 'errors')
    )
)
