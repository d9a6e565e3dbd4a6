-- The audit_trail feed unpacked into its new target.
WITH src AS (
    SELECT wf_key, wf_id, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = 'audit_trail'),
incoming AS (
    SELECT DISTINCT (SELECT COALESCE(date_trunc('second', max(t)) + INTERVAL 1 SECOND, TIMESTAMP '1970-01-01 00:00:01') FROM (SELECT insert_time AS t FROM ledger UNION ALL SELECT insert_time FROM postings)) AS insert_time,
           COALESCE(CASE WHEN json_type(j, '$.actor_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.actor_id') AS BIGINT) WHEN json_type(j, '$.actor_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.actor_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.actor_id') AS BIGINT) END, CAST(0 AS BIGINT)) AS actor_id,
           COALESCE(CASE WHEN json_type(j, '$.action') = 'VARCHAR' THEN json_extract_string(j, '$.action') END, '') AS action,
           COALESCE(CASE WHEN json_type(j, '$.object') = 'VARCHAR' THEN json_extract_string(j, '$.object') END, '') AS object,
           COALESCE(CASE WHEN json_type(j, '$.at') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.at'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(json_extract_string(j, '$.at') AS TIMESTAMP) END, TIMESTAMP '1970-01-01 00:00:00') AS at,
           COALESCE(CASE WHEN json_type(j, '$.detail') = 'VARCHAR' THEN json_extract_string(j, '$.detail') END, '') AS detail,
           wf_key, wf_id
    FROM src)
SELECT * FROM incoming
