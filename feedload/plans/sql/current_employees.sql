-- Newest batch per employee id of the hr_employees feed.
WITH src AS (
    SELECT wf_key, wf_id, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = 'hr_employees'),
rows AS (
    SELECT DISTINCT COALESCE(CASE WHEN json_type(j, '$.emp_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.emp_id') AS BIGINT) WHEN json_type(j, '$.emp_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.emp_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.emp_id') AS BIGINT) END, CAST(0 AS BIGINT)) AS emp_id,
                    COALESCE(CASE WHEN json_type(j, '$.full_name') = 'VARCHAR' THEN json_extract_string(j, '$.full_name') END, '') AS full_name,
                    COALESCE(CASE WHEN json_type(j, '$.dept_code') = 'VARCHAR' THEN json_extract_string(j, '$.dept_code') END, '') AS dept_code,
                    COALESCE(CASE WHEN json_type(j, '$.grade') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.grade') AS INTEGER) WHEN json_type(j, '$.grade') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.grade'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.grade') AS INTEGER) END, CAST(0 AS INTEGER)) AS grade,
                    COALESCE(CASE WHEN json_type(j, '$.hired_on') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.hired_on'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(json_extract_string(j, '$.hired_on') AS DATE) END, DATE '1970-01-01') AS hired_on,
           wf_key, wf_id
    FROM src)
SELECT emp_id, full_name, dept_code, grade, hired_on, wf_key, wf_id FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY wf_id DESC, full_name DESC, dept_code DESC,
                                 grade DESC, hired_on DESC, wf_key DESC) AS rn
    FROM rows)
WHERE rn = 1
