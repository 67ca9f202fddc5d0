SELECT * REPLACE (date_trunc('second', block_time) AS block_time) FROM ${build_swap_facts}
