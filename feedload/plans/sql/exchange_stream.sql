-- Stored postings plus the gl_postings batches whose declared slices all arrived in full, merged.
WITH ctl AS (
    SELECT wf_id, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = '_gp_exchange'),
led AS (
    SELECT wf_id, wf_name, cnt, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM ledger WHERE type = 'GP_OUT' AND wf_name <> '_gp_exchange'),
decl AS (
    SELECT DISTINCT wf_id, wf_key, cnt FROM (
        SELECT wf_id, COALESCE(CASE WHEN json_type(j, '$.wf_name') = 'VARCHAR' THEN json_extract_string(j, '$.wf_name') END, '') AS wf_name, COALESCE(CASE WHEN json_type(j, '$.wf_key') = 'VARCHAR' THEN json_extract_string(j, '$.wf_key') END, '') AS wf_key,
               COALESCE(CASE WHEN json_type(j, '$.cnt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.cnt') AS BIGINT) WHEN json_type(j, '$.cnt') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.cnt'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.cnt') AS BIGINT) END, CAST(0 AS BIGINT)) AS cnt
        FROM ctl
        UNION ALL
        SELECT wf_id, wf_name, COALESCE(CASE WHEN json_type(j, '$.wf_key') = 'VARCHAR' THEN json_extract_string(j, '$.wf_key') END, '') AS wf_key, cnt FROM led)
    WHERE wf_name = 'gl_postings'),
staged AS (
    SELECT wf_id, wf_key, count(*) AS n FROM exchange WHERE wf_name = 'gl_postings' GROUP BY wf_id, wf_key),
slices AS (
    SELECT COALESCE(s.wf_id, d.wf_id) AS wf_id, COALESCE(s.n, 0) = COALESCE(d.cnt, 0) AS ok,
           d.cnt IS NOT NULL AS declared
    FROM staged s FULL JOIN decl d ON s.wf_id = d.wf_id AND s.wf_key = d.wf_key),
complete AS (
    SELECT wf_id FROM slices GROUP BY wf_id HAVING bool_and(ok) AND bool_or(declared)),
src AS (
    SELECT wf_key, wf_id, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = 'gl_postings' AND wf_id IN (SELECT wf_id FROM complete)),
incoming AS (
    SELECT DISTINCT (SELECT COALESCE(date_trunc('second', max(t)) + INTERVAL 1 SECOND, TIMESTAMP '1970-01-01 00:00:01') FROM (SELECT insert_time AS t FROM ledger UNION ALL SELECT insert_time FROM postings)) AS insert_time,
           COALESCE(CASE WHEN json_type(j, '$.posting_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.posting_id') AS BIGINT) WHEN json_type(j, '$.posting_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.posting_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.posting_id') AS BIGINT) END, CAST(0 AS BIGINT)) AS posting_id,
           COALESCE(CASE WHEN json_type(j, '$.account_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.account_id') AS BIGINT) WHEN json_type(j, '$.account_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.account_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.account_id') AS BIGINT) END, CAST(0 AS BIGINT)) AS account_id,
           COALESCE(CASE WHEN json_type(j, '$.amount_cents') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.amount_cents') AS BIGINT) WHEN json_type(j, '$.amount_cents') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.amount_cents'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.amount_cents') AS BIGINT) END, CAST(0 AS BIGINT)) AS amount_cents,
           COALESCE(CASE WHEN json_type(j, '$.currency') = 'VARCHAR' THEN json_extract_string(j, '$.currency') END, '') AS currency,
           COALESCE(CASE WHEN json_type(j, '$.posted_at') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.posted_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(json_extract_string(j, '$.posted_at') AS TIMESTAMP) END, TIMESTAMP '1970-01-01 00:00:00') AS posted_at,
           COALESCE(CASE WHEN json_type(j, '$.memo') = 'VARCHAR' THEN json_extract_string(j, '$.memo') END, '') AS memo,
           wf_key, wf_id
    FROM src),
allrows AS (SELECT * FROM postings UNION ALL SELECT * FROM incoming)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY posting_id
        ORDER BY wf_id DESC NULLS LAST, insert_time DESC NULLS LAST, amount_cents DESC NULLS LAST,
                 account_id DESC NULLS LAST, currency DESC NULLS LAST, posted_at DESC NULLS LAST,
                 memo DESC NULLS LAST, wf_key DESC NULLS LAST) AS rn
    FROM allrows)
WHERE rn = 1
