-- Staged gl_postings rows against the total their manifests declare, within 1 percent.
WITH ctl AS (SELECT CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = '_gp_exchange'),
v AS (SELECT count(*) AS value FROM exchange WHERE wf_name = 'gl_postings'),
p AS (SELECT CAST(sum(COALESCE(CASE WHEN json_type(j, '$.cnt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.cnt') AS BIGINT) WHEN json_type(j, '$.cnt') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.cnt'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.cnt') AS BIGINT) END, CAST(0 AS BIGINT))) AS BIGINT) AS pass_value FROM ctl
      WHERE COALESCE(CASE WHEN json_type(j, '$.wf_name') = 'VARCHAR' THEN json_extract_string(j, '$.wf_name') END, '') = 'gl_postings')
SELECT v.value, p.pass_value,
       COALESCE(v.value >= p.pass_value * 0.99 AND v.value <= p.pass_value * 1.01, false) AS is_ok
FROM v, p
