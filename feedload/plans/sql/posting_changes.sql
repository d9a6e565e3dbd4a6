-- Postings that are new after the load, or differ from their newest stored version.
WITH later AS (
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
        FROM src),
    allrows AS (SELECT * FROM postings UNION ALL SELECT * FROM incoming)
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY posting_id
            ORDER BY wf_id DESC NULLS LAST, insert_time DESC NULLS LAST, amount_cents DESC NULLS LAST,
                     account_id DESC NULLS LAST, currency DESC NULLS LAST, posted_at DESC NULLS LAST,
                     memo DESC NULLS LAST, wf_key DESC NULLS LAST) AS rn
        FROM allrows)
    WHERE rn = 1),
earlier AS (
    WITH merged AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (
                PARTITION BY posting_id
                ORDER BY wf_id DESC NULLS LAST, insert_time DESC NULLS LAST, amount_cents DESC NULLS LAST,
                         account_id DESC NULLS LAST, currency DESC NULLS LAST, posted_at DESC NULLS LAST,
                         memo DESC NULLS LAST, wf_key DESC NULLS LAST) AS rn
            FROM postings)
        WHERE rn = 1)
    SELECT * FROM merged),
compared AS (
    SELECT a.*, b.posting_id IS NULL AS is_new,
           list_filter([
           CASE WHEN a.account_id IS DISTINCT FROM b.account_id THEN 'account_id' END,
           CASE WHEN a.amount_cents IS DISTINCT FROM b.amount_cents THEN 'amount_cents' END,
           CASE WHEN a.currency IS DISTINCT FROM b.currency THEN 'currency' END,
           CASE WHEN a.posted_at IS DISTINCT FROM b.posted_at THEN 'posted_at' END,
           CASE WHEN a.memo IS DISTINCT FROM b.memo THEN 'memo' END], lambda f: f IS NOT NULL) AS differing
    FROM later a LEFT JOIN earlier b USING (posting_id))
SELECT posting_id, CASE WHEN is_new THEN 'new' ELSE 'changed' END AS change,
       CASE WHEN is_new THEN [] ELSE differing END AS changed_fields,
       account_id, amount_cents, currency, posted_at, memo, wf_key
FROM compared WHERE is_new OR len(differing) > 0
