WITH split AS (
    SELECT line_id, line, '("(?:[^"]|"")*"|[^",][^,]*|)' AS field,
           '^' || concat_ws(',', field, field, field, field) || '$' AS record,
           regexp_matches(line, record) AS well_formed,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN [regexp_extract(line, record, 1), regexp_extract(line, record, 2),
                      regexp_extract(line, record, 3), regexp_extract(line, record, 4)]] AS v
    FROM labels_csv
), checked AS (
    SELECT line_id, v, lower(right(v[1], 40)) AS id, CASE
        WHEN line IN ('', 'address,label,flow_source,is_contract') THEN 'skipped'
        WHEN NOT well_formed THEN 'field_count'
        WHEN NOT regexp_full_match(coalesce(v[1], ''), '(0x)?[0-9a-fA-F]{40}') THEN 'address'
        WHEN length(v[2]) > 255 OR length(v[3]) > 100 THEN 'too_long'
        WHEN lower(v[4]) NOT IN ('true', 'false') THEN 'flag' END AS problem
    FROM split
), judged AS (
    SELECT *, problem IS NULL AND line_id = min(line_id) OVER (PARTITION BY id, problem) AS accepted
    FROM checked
)
SELECT line_id, coalesce(problem, if(accepted, 'accepted', 'duplicate')) AS status,
       if(accepted, id, NULL) AS address, if(accepted, v[2], NULL) AS label,
       if(accepted, v[3], NULL) AS flow_source,
       if(accepted, lower(v[4]) = 'true', NULL) AS is_contract
FROM judged
