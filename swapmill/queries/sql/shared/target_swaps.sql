-- The swaps of the target pools, with their pool's terms and their sender's label.
SELECT s.*, p.pool_kind, p.fee_bps,
       coalesce(l.is_contract, false) AS is_contract, coalesce(l.flow_source, 'Other') AS flow_source
FROM ${valued_swaps} s
JOIN ${pool_list} p ON p.pool_address = s.pool_address AND p.is_target
LEFT JOIN ${stored_labels} l ON l.address = s.sender
