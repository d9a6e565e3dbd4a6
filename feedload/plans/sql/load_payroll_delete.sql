-- The payroll_lines feed unpacked into its new target.
WITH src AS (
    SELECT wf_key, wf_id, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = 'payroll_lines'),
incoming AS (
    SELECT DISTINCT (SELECT COALESCE(date_trunc('second', max(t)) + INTERVAL 1 SECOND, TIMESTAMP '1970-01-01 00:00:01') FROM (SELECT insert_time AS t FROM ledger UNION ALL SELECT insert_time FROM postings)) AS insert_time,
           COALESCE(CASE WHEN json_type(j, '$.emp_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.emp_id') AS BIGINT) WHEN json_type(j, '$.emp_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.emp_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.emp_id') AS BIGINT) END, CAST(0 AS BIGINT)) AS emp_id,
           COALESCE(CASE WHEN json_type(j, '$.period') = 'VARCHAR' THEN json_extract_string(j, '$.period') END, '') AS period,
           COALESCE(CASE WHEN json_type(j, '$.pay_code') = 'VARCHAR' THEN json_extract_string(j, '$.pay_code') END, '') AS pay_code,
           COALESCE(CASE WHEN json_type(j, '$.amount_cents') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.amount_cents') AS BIGINT) WHEN json_type(j, '$.amount_cents') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.amount_cents'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.amount_cents') AS BIGINT) END, CAST(0 AS BIGINT)) AS amount_cents,
           wf_key, wf_id
    FROM src)
SELECT * FROM incoming
