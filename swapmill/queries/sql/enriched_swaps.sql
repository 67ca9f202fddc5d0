SELECT (row_number() OVER (ORDER BY block_time DESC, tx_hash, log_index))::INT AS place, *
FROM ${build_swap_facts} QUALIFY place <= 100
