-- The fx_rates rows with a slice key, unpacked into the new target.
WITH src AS (
    SELECT wf_key, wf_id, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = 'fx_rates' AND wf_key <> '')
SELECT DISTINCT (SELECT COALESCE(date_trunc('second', max(t)) + INTERVAL 1 SECOND, TIMESTAMP '1970-01-01 00:00:01') FROM (SELECT insert_time AS t FROM ledger UNION ALL SELECT insert_time FROM postings)) AS insert_time,
       COALESCE(CASE WHEN json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ts'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(json_extract_string(j, '$.ts') AS TIMESTAMP) END, TIMESTAMP '1970-01-01 00:00:00') AS ts,
       COALESCE(CASE WHEN json_type(j, '$.currency') = 'VARCHAR' THEN json_extract_string(j, '$.currency') END, '') AS currency,
       COALESCE(CASE WHEN json_type(j, '$.rate_micro') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.rate_micro') AS BIGINT) WHEN json_type(j, '$.rate_micro') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.rate_micro'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.rate_micro') AS BIGINT) END, CAST(0 AS BIGINT)) AS rate_micro,
       wf_key, wf_id
FROM src
