WITH wanted AS (
    SELECT unnest(if(kind = 'gas', ['receipt', 'transaction'], ['code'])) AS request, lookup_id
    FROM ${pending_lookups}
    EXCEPT SELECT 'receipt', lower(hex(tx_hash)) FROM ${receipt_answers}
    EXCEPT SELECT 'transaction', lower(hex(tx_hash)) FROM ${transaction_answers}
), tried (request, lookup_id, fetched_at) AS (
    SELECT 'receipt', lower(hex(tx_hash)), fetched_at FROM receipts
    UNION SELECT 'transaction', lower(hex(tx_hash)), fetched_at FROM txs
    UNION SELECT 'code', lower(hex(address)), fetched_at FROM account_code
)
SELECT request, '0x' || id AS lookup_id, attempts, last_attempt,
       (row_number() OVER (PARTITION BY request ORDER BY last_attempt NULLS FIRST, id) + 99) // 100 AS batch_no
FROM (
    SELECT request, lookup_id AS id, count(fetched_at) AS attempts,
           make_timestamp(epoch_us(max(fetched_at))) AS last_attempt
    FROM wanted LEFT JOIN tried USING (request, lookup_id) GROUP BY ALL
)
