SELECT check_name, status, passed, observed,
       (SELECT count(*) FROM raw_swaps) AS raw_swaps, observed::BIGINT AS facts
FROM ${validation_report} WHERE check_name = 'swap_counts'
