SELECT block_date, swaps, swaps - n AS unstamped, lags[(n + 1) // 2] AS median_lag,
       lags[(99 * n + 99) // 100] AS p99_lag, lags[n] AS max_lag, missed_run
FROM (
    SELECT block_date, count(*) AS swaps, count(created_at) AS n,
           list_sort(list(epoch(created_at - block_time)), 'ASC', 'NULLS LAST') AS lags,
           count(*) FILTER (created_at >= block_date + INTERVAL 26 HOURS) AS missed_run
    FROM ${swaps} GROUP BY block_date
)
