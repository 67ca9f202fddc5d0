SELECT lower(hex(address)) AS address, label, flow_source, is_contract,
       make_timestamp(epoch_us(created_at)) AS created_at,
       make_timestamp(epoch_us(updated_at)) AS updated_at
FROM address_labels
