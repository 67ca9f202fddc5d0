SELECT * REPLACE (lower(hex(address)) AS address) FROM tokens
