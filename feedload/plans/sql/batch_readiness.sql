-- Per staged batch and data feed: staged against declared slices and rows, and completeness.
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
    SELECT wf_id, wf_name, wf_key, count(*) AS n FROM exchange
    WHERE wf_name <> '_gp_exchange' GROUP BY wf_id, wf_name, wf_key),
slices AS (
    SELECT COALESCE(s.wf_id, d.wf_id) AS wf_id, COALESCE(s.wf_name, d.wf_name) AS wf_name,
           COALESCE(s.wf_key, d.wf_key) AS wf_key, s.n, d.cnt
    FROM staged s FULL JOIN decl d
      ON s.wf_id = d.wf_id AND s.wf_name = d.wf_name AND s.wf_key = d.wf_key),
per_batch AS (
    SELECT wf_id, wf_name,
           count(DISTINCT CASE WHEN n IS NOT NULL THEN wf_key END) AS staged_slices,
           count(DISTINCT CASE WHEN cnt IS NOT NULL THEN wf_key END) AS declared_slices,
           CAST(COALESCE(sum(cnt), 0) AS BIGINT) AS declared_rows,
           bool_and(COALESCE(n, 0) = COALESCE(cnt, 0)) AS all_ok
    FROM slices GROUP BY wf_id, wf_name),
staged_rows AS (
    SELECT wf_id, wf_name, CAST(sum(n) AS BIGINT) AS staged_rows FROM staged GROUP BY wf_id, wf_name)
SELECT p.wf_id, p.wf_name, p.staged_slices, p.declared_slices, r.staged_rows, p.declared_rows,
       p.all_ok AND p.declared_slices > 0 AS complete
FROM per_batch p JOIN staged_rows r ON p.wf_id = r.wf_id AND p.wf_name = r.wf_name
