-- Rows, batch ids and load times of the last load and of the whole merged target.
WITH merged AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY posting_id
            ORDER BY wf_id DESC NULLS LAST, insert_time DESC NULLS LAST, amount_cents DESC NULLS LAST,
                     account_id DESC NULLS LAST, currency DESC NULLS LAST, posted_at DESC NULLS LAST,
                     memo DESC NULLS LAST, wf_key DESC NULLS LAST) AS rn
        FROM postings)
    WHERE rn = 1)
SELECT 'now' AS type, count(*) AS row_cnt, min(wf_id) AS min_ctl, max(wf_id) AS max_ctl,
       min(insert_time) AS min_its, max(insert_time) AS max_its
FROM merged WHERE insert_time = (SELECT max(insert_time) FROM postings)
UNION ALL
SELECT 'all', count(*), min(wf_id), max(wf_id), min(insert_time), max(insert_time) FROM merged
