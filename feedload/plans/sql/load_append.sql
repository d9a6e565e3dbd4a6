-- Every stored postings row plus every incoming gl_postings row.
WITH src AS (
    SELECT wf_key, wf_id, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = 'gl_postings'),
incoming AS (
    SELECT DISTINCT (SELECT COALESCE(date_trunc('second', max(t)) + INTERVAL 1 SECOND, TIMESTAMP '1970-01-01 00:00:01') FROM (SELECT insert_time AS t FROM ledger UNION ALL SELECT insert_time FROM postings)) AS insert_time,
           COALESCE(CASE WHEN json_type(j, '$.posting_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.posting_id') AS BIGINT) WHEN json_type(j, '$.posting_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.posting_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.posting_id') AS BIGINT) END, CAST(0 AS BIGINT)) AS posting_id,
           COALESCE(CASE WHEN json_type(j, '$.account_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.account_id') AS BIGINT) WHEN json_type(j, '$.account_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.account_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.account_id') AS BIGINT) END, CAST(0 AS BIGINT)) AS account_id,
           COALESCE(CASE WHEN json_type(j, '$.amount_cents') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.amount_cents') AS BIGINT) WHEN json_type(j, '$.amount_cents') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.amount_cents'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.amount_cents') AS BIGINT) END, CAST(0 AS BIGINT)) AS amount_cents,
           COALESCE(CASE WHEN json_type(j, '$.currency') = 'VARCHAR' THEN json_extract_string(j, '$.currency') END, '') AS currency,
           COALESCE(CASE WHEN json_type(j, '$.posted_at') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.posted_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(json_extract_string(j, '$.posted_at') AS TIMESTAMP) END, TIMESTAMP '1970-01-01 00:00:00') AS posted_at,
           COALESCE(CASE WHEN json_type(j, '$.memo') = 'VARCHAR' THEN json_extract_string(j, '$.memo') END, '') AS memo,
           wf_key, wf_id
    FROM src)
SELECT * FROM postings
UNION ALL
SELECT * FROM incoming
