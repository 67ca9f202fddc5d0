SELECT tx_hash, fetched_at,
       CASE WHEN json_type(doc, 'gasPrice') LIKE '%BIGINT'
            THEN try_cast(doc ->> 'gasPrice' AS BIGINT) END AS gas_price
FROM (SELECT *, try_cast(body AS JSON) AS doc FROM txs)
WHERE json_type(doc) = 'OBJECT' AND (doc ->> 'error') IS NULL
