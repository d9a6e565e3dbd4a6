-- Payroll lines per period and the employee's current department; id 0 has none.
WITH src AS (
    SELECT wf_key, wf_id, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = 'payroll_lines'),
incoming AS (
    SELECT DISTINCT (SELECT COALESCE(date_trunc('second', max(t)) + INTERVAL 1 SECOND, TIMESTAMP '1970-01-01 00:00:01') FROM (SELECT insert_time AS t FROM ledger UNION ALL SELECT insert_time FROM postings)) AS insert_time,
           COALESCE(CASE WHEN json_type(j, '$.emp_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.emp_id') AS BIGINT) WHEN json_type(j, '$.emp_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.emp_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.emp_id') AS BIGINT) END, CAST(0 AS BIGINT)) AS emp_id,
           COALESCE(CASE WHEN json_type(j, '$.period') = 'VARCHAR' THEN json_extract_string(j, '$.period') END, '') AS period,
           COALESCE(CASE WHEN json_type(j, '$.pay_code') = 'VARCHAR' THEN json_extract_string(j, '$.pay_code') END, '') AS pay_code,
           COALESCE(CASE WHEN json_type(j, '$.amount_cents') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.amount_cents') AS BIGINT) WHEN json_type(j, '$.amount_cents') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.amount_cents'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.amount_cents') AS BIGINT) END, CAST(0 AS BIGINT)) AS amount_cents,
           wf_key, wf_id
    FROM src),
people_src AS (
    SELECT wf_key, wf_id, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = 'hr_employees'),
people AS (
    SELECT DISTINCT COALESCE(CASE WHEN json_type(j, '$.emp_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.emp_id') AS BIGINT) WHEN json_type(j, '$.emp_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.emp_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.emp_id') AS BIGINT) END, CAST(0 AS BIGINT)) AS emp_id,
                    COALESCE(CASE WHEN json_type(j, '$.full_name') = 'VARCHAR' THEN json_extract_string(j, '$.full_name') END, '') AS full_name,
                    COALESCE(CASE WHEN json_type(j, '$.dept_code') = 'VARCHAR' THEN json_extract_string(j, '$.dept_code') END, '') AS dept_code,
                    COALESCE(CASE WHEN json_type(j, '$.grade') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.grade') AS INTEGER) WHEN json_type(j, '$.grade') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.grade'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.grade') AS INTEGER) END, CAST(0 AS INTEGER)) AS grade,
                    COALESCE(CASE WHEN json_type(j, '$.hired_on') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.hired_on'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(json_extract_string(j, '$.hired_on') AS DATE) END, DATE '1970-01-01') AS hired_on,
           wf_key, wf_id
    FROM people_src),
employees AS (
    SELECT emp_id, full_name, dept_code, grade, hired_on, wf_key, wf_id FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY wf_id DESC, full_name DESC, dept_code DESC,
                                 grade DESC, hired_on DESC, wf_key DESC) AS rn
    FROM people)
WHERE rn = 1)
SELECT period, dept_code, count(*) AS lines,
       count(DISTINCT i.emp_id) FILTER (WHERE i.emp_id <> 0) AS employees,
       CAST(sum(amount_cents) AS BIGINT) AS amount_cents
FROM incoming i LEFT JOIN employees e ON i.emp_id = e.emp_id AND i.emp_id <> 0
GROUP BY period, dept_code
