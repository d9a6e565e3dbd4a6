-- The postings target merged: newest version per posting id.
WITH merged AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY posting_id
            ORDER BY wf_id DESC NULLS LAST, insert_time DESC NULLS LAST, amount_cents DESC NULLS LAST,
                     account_id DESC NULLS LAST, currency DESC NULLS LAST, posted_at DESC NULLS LAST,
                     memo DESC NULLS LAST, wf_key DESC NULLS LAST) AS rn
        FROM postings)
    WHERE rn = 1)
SELECT * FROM merged
