-- The timesheets feed's rows with a slice key, unpacked into the new target.
WITH src AS (
    SELECT wf_key, wf_id, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = 'timesheets' AND wf_key <> ''),
incoming AS (
    SELECT DISTINCT (SELECT COALESCE(date_trunc('second', max(t)) + INTERVAL 1 SECOND, TIMESTAMP '1970-01-01 00:00:01') FROM (SELECT insert_time AS t FROM ledger UNION ALL SELECT insert_time FROM postings)) AS insert_time,
           COALESCE(CASE WHEN json_type(j, '$.emp_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.emp_id') AS BIGINT) WHEN json_type(j, '$.emp_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.emp_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.emp_id') AS BIGINT) END, CAST(0 AS BIGINT)) AS emp_id,
           COALESCE(CASE WHEN json_type(j, '$.work_date') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.work_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(json_extract_string(j, '$.work_date') AS DATE) END, DATE '1970-01-01') AS work_date,
           COALESCE(CASE WHEN json_type(j, '$.project') = 'VARCHAR' THEN json_extract_string(j, '$.project') END, '') AS project,
           COALESCE(CASE WHEN json_type(j, '$.minutes') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.minutes') AS INTEGER) WHEN json_type(j, '$.minutes') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.minutes'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.minutes') AS INTEGER) END, CAST(0 AS INTEGER)) AS minutes,
           wf_key, wf_id
    FROM src)
SELECT * FROM incoming
