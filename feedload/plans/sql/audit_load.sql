-- Audit rows of the last load of the postings target, per batch and slice.
WITH merged AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY posting_id
            ORDER BY wf_id DESC NULLS LAST, insert_time DESC NULLS LAST, amount_cents DESC NULLS LAST,
                     account_id DESC NULLS LAST, currency DESC NULLS LAST, posted_at DESC NULLS LAST,
                     memo DESC NULLS LAST, wf_key DESC NULLS LAST) AS rn
        FROM postings)
    WHERE rn = 1),
loaded AS (
    SELECT wf_id, wf_key, strlen(COALESCE(strftime(insert_time, '%Y-%m-%d %H:%M:%S'), '') || COALESCE(CAST(posting_id AS VARCHAR), '') || COALESCE(CAST(account_id AS VARCHAR), '') || COALESCE(CAST(amount_cents AS VARCHAR), '') || COALESCE(currency, '') || COALESCE(strftime(posted_at, '%Y-%m-%d %H:%M:%S'), '') || COALESCE(memo, '') || COALESCE(wf_key, '') || COALESCE(CAST(wf_id AS VARCHAR), '')) AS len
    FROM merged WHERE insert_time = (SELECT max(insert_time) FROM postings))
SELECT (SELECT max(insert_time) FROM postings) AS insert_time, 'CH_IN' AS type, 'gl_postings' AS wf_name, count(*) AS cnt,
       CAST(sum(len) AS BIGINT) AS sum_len,
       '{"min_len":"' || min(len) || '","max_len":"' || max(len) || '","time":"0"}' AS wf_data,
       wf_key, wf_id
FROM loaded GROUP BY wf_id, wf_key
