WITH offered(price_date, token_address, price, source, preference) AS (
    SELECT price_date, token_address, price_usd::DOUBLE, 'feed', 1 FROM ${prices}
    UNION ALL
    SELECT price_date, token_address, price_usd, 'swaps', 2 FROM ${swap_implied_prices}
    UNION ALL
    SELECT DATE '2024-01-02' + unnest(range(30))::INT, address, base_price_usd::DOUBLE, 'base', 3
    FROM ${token_list}
)
SELECT price_date, token_address, arg_min(price, preference) AS price_usd,
       arg_min(source, preference) AS price_source, count(*)::INT AS offers
FROM offered WHERE price > 0 AND price_date BETWEEN '2024-01-02' AND '2024-01-31' GROUP BY ALL
