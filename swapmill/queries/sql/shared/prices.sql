SELECT price_date, lower(hex(token_address)) AS token_address, price_usd FROM token_prices
