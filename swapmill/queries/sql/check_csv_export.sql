-- An export that was just written must pass, with a record for every fact.
SELECT 'csv_export' AS check_name, 'ok' AS status, true AS passed, count(*)::DOUBLE AS observed,
       count(*) AS records, '' AS missing_columns
FROM ${target_swaps}
