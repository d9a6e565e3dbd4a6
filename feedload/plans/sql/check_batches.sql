-- Per batch with a batch manifest: declared manifest rows against the feeds staged.
WITH ctl AS (
    SELECT wf_id, wf_key, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = '_gp_exchange'),
bm AS (
    SELECT wf_id, CAST(sum(COALESCE(CASE WHEN json_type(j, '$.cnt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.cnt') AS BIGINT) WHEN json_type(j, '$.cnt') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.cnt'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.cnt') AS BIGINT) END, CAST(0 AS BIGINT))) AS BIGINT) AS wf_cnt, max(wf_key) AS wf_key
    FROM ctl WHERE COALESCE(CASE WHEN json_type(j, '$.wf_name') = 'VARCHAR' THEN json_extract_string(j, '$.wf_name') END, '') = '_gp_exchange'
    GROUP BY wf_id),
present AS (
    SELECT wf_id, count(DISTINCT wf_name) AS chk_cnt, count(*) AS chk_row FROM exchange GROUP BY wf_id)
SELECT bm.wf_cnt = COALESCE(p.chk_cnt, 0) AS is_ok, bm.wf_id, bm.wf_key, bm.wf_cnt,
       CAST(COALESCE(p.chk_cnt, 0) AS BIGINT) AS chk_cnt, CAST(COALESCE(p.chk_row, 0) AS BIGINT) AS chk_row
FROM bm LEFT JOIN present p ON bm.wf_id = p.wf_id
