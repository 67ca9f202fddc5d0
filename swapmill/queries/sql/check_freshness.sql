SELECT 'freshness' AS check_name, if(age_hours <= 24, 'ok', 'fail') AS status, status = 'ok' AS passed,
       age_hours AS observed, latest_swap, age_hours
FROM (
    SELECT max(block_time) AS latest_swap,
           epoch(TIMESTAMP '2024-01-31 02:00:00' - latest_swap) / 3600 AS age_hours
    FROM ${swaps}
)
