-- Per staged slice: staged rows against each distinct declared count (0 when none).
WITH ctl AS (
    SELECT wf_id, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = '_gp_exchange'),
led AS (
    SELECT wf_id, wf_name, cnt, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM ledger WHERE type = 'GP_OUT' AND wf_name <> '_gp_exchange'),
decl AS (
    SELECT DISTINCT wf_id, wf_name, wf_key, cnt FROM (
        SELECT wf_id, COALESCE(CASE WHEN json_type(j, '$.wf_name') = 'VARCHAR' THEN json_extract_string(j, '$.wf_name') END, '') AS wf_name, COALESCE(CASE WHEN json_type(j, '$.wf_key') = 'VARCHAR' THEN json_extract_string(j, '$.wf_key') END, '') AS wf_key,
               COALESCE(CASE WHEN json_type(j, '$.cnt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.cnt') AS BIGINT) WHEN json_type(j, '$.cnt') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.cnt'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.cnt') AS BIGINT) END, CAST(0 AS BIGINT)) AS cnt
        FROM ctl
        UNION ALL
        SELECT wf_id, wf_name, COALESCE(CASE WHEN json_type(j, '$.wf_key') = 'VARCHAR' THEN json_extract_string(j, '$.wf_key') END, '') AS wf_key, cnt FROM led)
    WHERE wf_name <> '_gp_exchange'),
staged AS (
    SELECT wf_id, wf_name, wf_key, count(*) AS wf_cnt FROM exchange
    WHERE wf_name <> '_gp_exchange' GROUP BY wf_id, wf_name, wf_key)
SELECT s.wf_cnt = COALESCE(d.cnt, 0) AS is_ok, s.wf_id, s.wf_name, s.wf_key, s.wf_cnt,
       CAST(COALESCE(d.cnt, 0) AS BIGINT) AS chk_cnt
FROM staged s LEFT JOIN decl d ON s.wf_id = d.wf_id AND s.wf_name = d.wf_name AND s.wf_key = d.wf_key
