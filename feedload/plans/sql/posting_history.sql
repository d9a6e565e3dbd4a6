-- The current version of each posting at every load time; one row per version, from load to load.
WITH times AS (SELECT DISTINCT posting_id, insert_time AS t FROM postings),
states AS (
    SELECT p.*, t FROM times JOIN postings p USING (posting_id) WHERE p.insert_time <= t
    QUALIFY row_number() OVER (
        PARTITION BY posting_id, t
        ORDER BY wf_id DESC, insert_time DESC, amount_cents DESC, account_id DESC, currency DESC,
                 posted_at DESC, memo DESC NULLS LAST, wf_key DESC) = 1)
SELECT posting_id, account_id, amount_cents, currency, posted_at, memo, wf_key, wf_id,
       t AS valid_from, lead(t) OVER (PARTITION BY posting_id ORDER BY t) AS valid_to
FROM states WHERE insert_time = t
