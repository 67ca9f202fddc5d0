SELECT row_number() OVER (ORDER BY block_time DESC, tx_hash, log_index) AS line_no,
       concat_ws(',', strftime(block_time, '%Y-%m-%d %H:%M:%S'), tx_hash, log_index, pool_address,
                 token0, token1, amount0, amount1, price0_usd, price1_usd,
                 if(trader = '', '""', trader), if(is_contract, 't', 'f'),
                 if(flow_source = '' OR regexp_matches(flow_source, '[,"\r\n]'),
                    '"' || replace(flow_source, '"', '""') || '"', flow_source),
                 hop_index, coalesce(gas_used::VARCHAR, '')) AS line
FROM ${build_swap_facts}
