-- The leave_requests feed unpacked into its new target.
WITH src AS (
    SELECT wf_key, wf_id, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = 'leave_requests')
SELECT DISTINCT (SELECT COALESCE(date_trunc('second', max(t)) + INTERVAL 1 SECOND, TIMESTAMP '1970-01-01 00:00:01') FROM (SELECT insert_time AS t FROM ledger UNION ALL SELECT insert_time FROM postings)) AS insert_time,
       COALESCE(CASE WHEN json_type(j, '$.emp_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.emp_id') AS BIGINT) WHEN json_type(j, '$.emp_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.emp_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.emp_id') AS BIGINT) END, CAST(0 AS BIGINT)) AS emp_id,
       COALESCE(CASE WHEN json_type(j, '$.leave_type') = 'VARCHAR' THEN json_extract_string(j, '$.leave_type') END, '') AS leave_type,
       COALESCE(CASE WHEN json_type(j, '$.date_from') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.date_from'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(json_extract_string(j, '$.date_from') AS DATE) END, DATE '1970-01-01') AS date_from,
       COALESCE(CASE WHEN json_type(j, '$.date_to') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.date_to'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(json_extract_string(j, '$.date_to') AS DATE) END, DATE '1970-01-01') AS date_to,
       wf_key, wf_id
FROM src
