SELECT * FROM (
    SELECT address, unnest(['label', 'flow_source', 'is_contract']) AS field,
           unnest([s.label, s.flow_source, s.is_contract::VARCHAR]) AS stored,
           unnest([f.label, f.flow_source, f.is_contract::VARCHAR]) AS in_file
    FROM ${stored_labels} s JOIN ${read_labels_csv} f USING (address)
)
WHERE in_file IS NOT NULL AND stored IS DISTINCT FROM in_file
