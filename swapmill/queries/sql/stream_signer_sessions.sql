WITH marked AS (
    SELECT *, epoch(block_time - lag(block_time) OVER (PARTITION BY origin ORDER BY block_time)) AS pause
    FROM ${swaps} WHERE origin IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY origin ORDER BY block_time) AS number
    FROM marked
)
SELECT origin, min(block_time) AS session_start, max(block_time) AS session_end, count(*) AS swaps,
       count(*) FILTER (sender <> origin) AS routed_swaps
FROM numbered GROUP BY origin, number
