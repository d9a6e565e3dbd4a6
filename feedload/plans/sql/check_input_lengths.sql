-- Per staged slice: payload byte total, minimum and maximum against the manifests.
WITH ctl AS (
    SELECT wf_id, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = '_gp_exchange'),
decl AS (
    SELECT DISTINCT * FROM (
        SELECT wf_id, CASE WHEN json_type(j, '$.wf_name') = 'VARCHAR' THEN json_extract_string(j, '$.wf_name') END AS wf_name,
               CASE WHEN json_type(j, '$.wf_key') = 'VARCHAR' THEN json_extract_string(j, '$.wf_key') END AS wf_key,
               CASE WHEN json_type(j, '$.sum_len') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.sum_len') AS BIGINT) WHEN json_type(j, '$.sum_len') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.sum_len'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.sum_len') AS BIGINT) END AS decl_sum_len,
               CASE WHEN json_type(j, '$.min_len') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.min_len') AS BIGINT) WHEN json_type(j, '$.min_len') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.min_len'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.min_len') AS BIGINT) END AS decl_min_len,
               CASE WHEN json_type(j, '$.max_len') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.max_len') AS BIGINT) WHEN json_type(j, '$.max_len') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.max_len'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.max_len') AS BIGINT) END AS decl_max_len
        FROM ctl)
    WHERE wf_name <> '_gp_exchange'),
staged AS (
    SELECT wf_id, wf_name, wf_key, CAST(sum(strlen(wf_data)) AS BIGINT) AS sum_len,
           CAST(min(strlen(wf_data)) AS BIGINT) AS min_len, CAST(max(strlen(wf_data)) AS BIGINT) AS max_len
    FROM exchange WHERE wf_name <> '_gp_exchange' GROUP BY wf_id, wf_name, wf_key)
SELECT COALESCE(s.sum_len = d.decl_sum_len AND s.min_len = d.decl_min_len AND s.max_len = d.decl_max_len, false) AS is_ok,
       s.wf_id, s.wf_name, s.wf_key, s.sum_len, s.min_len, s.max_len,
       d.decl_sum_len, d.decl_min_len, d.decl_max_len
FROM staged s LEFT JOIN decl d ON s.wf_id = d.wf_id AND s.wf_name = d.wf_name AND s.wf_key = d.wf_key
