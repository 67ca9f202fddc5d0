SELECT *, CASE
    WHEN length(tx_hash) <> 64 THEN 'tx_hash'
    WHEN pool_address IS NULL THEN 'no_pool'
    WHEN args IS NULL THEN 'params'
    WHEN sender IS NULL THEN 'sender'
    WHEN amount0 IS NULL OR amount1 IS NULL THEN 'amount' END AS reason
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(args ->> 'sender', '(0x|\\x)?[0-9a-fA-F]{40}')
                THEN lower(right(args ->> 'sender', 40)) END AS sender,
           CASE WHEN regexp_full_match(args ->> 'amount0', '-?[0-9]{1,38}')
                THEN (args ->> 'amount0')::HUGEINT END AS amount0,
           CASE WHEN regexp_full_match(args ->> 'amount1', '-?[0-9]{1,38}')
                THEN (args ->> 'amount1')::HUGEINT END AS amount1,
           CASE WHEN json_type(args, 'tick') LIKE '%BIGINT'
                THEN try_cast(args ->> 'tick' AS INT) END AS tick
    FROM ${events} WHERE event_name = 'Swap'
)
