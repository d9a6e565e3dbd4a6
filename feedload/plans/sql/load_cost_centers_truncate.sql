-- The cost_centers feed unpacked: the target holds exactly these rows.
WITH src AS (
    SELECT wf_key, wf_id, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = 'cost_centers'),
incoming AS (
    SELECT DISTINCT (SELECT COALESCE(date_trunc('second', max(t)) + INTERVAL 1 SECOND, TIMESTAMP '1970-01-01 00:00:01') FROM (SELECT insert_time AS t FROM ledger UNION ALL SELECT insert_time FROM postings)) AS insert_time,
           COALESCE(CASE WHEN json_type(j, '$.cc_code') = 'VARCHAR' THEN json_extract_string(j, '$.cc_code') END, '') AS cc_code,
           COALESCE(CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END, '') AS name,
           COALESCE(CASE WHEN json_type(j, '$.owner_emp_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.owner_emp_id') AS BIGINT) WHEN json_type(j, '$.owner_emp_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.owner_emp_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.owner_emp_id') AS BIGINT) END, CAST(0 AS BIGINT)) AS owner_emp_id,
           wf_key, wf_id
    FROM src)
SELECT * FROM incoming
