-- The newest batch of the last load in the merged target against its declared count.
WITH merged AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY posting_id
            ORDER BY wf_id DESC NULLS LAST, insert_time DESC NULLS LAST, amount_cents DESC NULLS LAST,
                     account_id DESC NULLS LAST, currency DESC NULLS LAST, posted_at DESC NULLS LAST,
                     memo DESC NULLS LAST, wf_key DESC NULLS LAST) AS rn
        FROM postings)
    WHERE rn = 1),
loaded AS (SELECT * FROM merged WHERE insert_time = (SELECT max(insert_time) FROM postings)),
newest AS (
    SELECT wf_id, count(DISTINCT wf_key) AS key_cnt, count(*) AS row_cnt FROM loaded
    GROUP BY wf_id ORDER BY wf_id DESC LIMIT 1),
led AS (
    SELECT wf_id, cnt, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM ledger WHERE type = 'GP_OUT' AND wf_name = 'gl_postings'),
decl AS (
    SELECT wf_id, sum(cnt) AS c FROM (SELECT DISTINCT wf_id, COALESCE(CASE WHEN json_type(j, '$.wf_key') = 'VARCHAR' THEN json_extract_string(j, '$.wf_key') END, '') AS k, cnt FROM led)
    GROUP BY wf_id)
SELECT n.row_cnt = COALESCE(d.c, 0) AS is_ok, n.wf_id, n.key_cnt, n.row_cnt,
       CAST(COALESCE(d.c, 0) AS BIGINT) AS chk_cnt
FROM newest n LEFT JOIN decl d ON n.wf_id = d.wf_id
