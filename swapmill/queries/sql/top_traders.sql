SELECT (row_number() OVER (ORDER BY sum_amount0::HUGEINT DESC, trader))::INT AS place, *
FROM ${trader_totals} QUALIFY place <= 100
