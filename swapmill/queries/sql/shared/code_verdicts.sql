-- Whether each address's newest code makes it a contract.
SELECT lower(hex(address)) AS address, octet_length(code) > 2 AS is_contract
FROM account_code WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY address ORDER BY fetched_at DESC, octet_length(code) DESC) = 1
