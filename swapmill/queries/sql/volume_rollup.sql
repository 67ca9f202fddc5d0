SELECT if(d IS NULL, '-', 'd') || if(p IS NULL, '-', 'p') || if(f IS NULL, '-', 'f') AS grain,
       coalesce(d, 'all') AS period, coalesce(p, 'all') AS pool_address,
       coalesce(f, 'all') AS flow_source, count(*) AS swaps, count(DISTINCT tx_hash) AS transactions,
       count(DISTINCT sender) AS traders, sum(volume_usd) AS volume_usd
FROM (SELECT *, block_date::VARCHAR AS d, pool_address AS p, flow_source AS f FROM ${target_swaps})
GROUP BY CUBE (d, p, f) HAVING count(*) > 0
