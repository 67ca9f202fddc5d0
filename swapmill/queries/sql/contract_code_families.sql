WITH latest AS (
    SELECT lower(hex(address)) AS address, code FROM account_code WHERE code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY address ORDER BY fetched_at DESC, octet_length(code) DESC, code) = 1
)
SELECT min(address) AS family, octet_length(code)::INT AS code_bytes, count(*) AS members,
       count(*) FILTER (label <> '') AS named_members, coalesce(sum(sent), 0)::BIGINT AS swaps
FROM latest
LEFT JOIN ${stored_labels} USING (address)
LEFT JOIN (SELECT sender AS address, count(*) AS sent FROM ${swaps} GROUP BY ALL) USING (address)
WHERE octet_length(code) > 2 GROUP BY code
