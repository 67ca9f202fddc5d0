SELECT tx_hash, fetched_at, try_cast(doc ->> 'gasUsed' AS BIGINT) AS gas_used
FROM (SELECT *, try_cast(body AS JSON) AS doc FROM receipts)
WHERE json_type(doc, 'gasUsed') LIKE '%BIGINT' AND gas_used IS NOT NULL
