-- The ledger's next state after registering staged manifests, merged newest first.
WITH ctl AS (
    SELECT wf_id, wf_key, wf_data, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = '_gp_exchange'),
new_rows AS (
    SELECT (SELECT COALESCE(date_trunc('second', max(insert_time)) + INTERVAL 1 SECOND, TIMESTAMP '1970-01-01 00:00:01') FROM ledger) AS insert_time, 'GP_OUT' AS type, COALESCE(CASE WHEN json_type(j, '$.wf_name') = 'VARCHAR' THEN json_extract_string(j, '$.wf_name') END, '') AS wf_name,
           COALESCE(CASE WHEN json_type(j, '$.cnt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.cnt') AS BIGINT) WHEN json_type(j, '$.cnt') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.cnt'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.cnt') AS BIGINT) END, CAST(0 AS BIGINT)) AS cnt, COALESCE(CASE WHEN json_type(j, '$.sum_len') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.sum_len') AS BIGINT) WHEN json_type(j, '$.sum_len') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.sum_len'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.sum_len') AS BIGINT) END, CAST(0 AS BIGINT)) AS sum_len, wf_data, wf_key, wf_id
    FROM ctl),
allrows AS (
    SELECT insert_time, type, wf_name, cnt, sum_len, wf_data, wf_key, wf_id FROM ledger
    UNION ALL
    SELECT * FROM new_rows),
keyed AS (
    SELECT *, COALESCE(CASE WHEN json_type(CASE WHEN json_valid(wf_data) THEN wf_data END, '$.wf_key') = 'VARCHAR' THEN json_extract_string(CASE WHEN json_valid(wf_data) THEN wf_data END, '$.wf_key') END, '') AS mkey FROM allrows)
SELECT insert_time, type, wf_name, cnt, sum_len, wf_data, wf_key, wf_id FROM (
    SELECT *, row_number() OVER (PARTITION BY wf_id, wf_name, wf_key, type, mkey
                                 ORDER BY insert_time DESC NULLS LAST, wf_data DESC NULLS LAST,
                                          cnt DESC NULLS LAST, sum_len DESC NULLS LAST) AS rn
    FROM keyed)
WHERE rn = 1
