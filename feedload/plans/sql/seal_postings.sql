-- Postings packed into new batches (continuing after the ledger's newest id) and sealed.
WITH seal AS (
    SELECT strftime(COALESCE(date_trunc('second', max(t)) + INTERVAL 1 SECOND,
                             TIMESTAMP '1970-01-01 00:00:01'), '%Y-%m-%d %H:%M:%S') AS k
    FROM (SELECT insert_time AS t FROM ledger UNION ALL SELECT insert_time FROM postings)),
first_id AS (SELECT COALESCE(max(wf_id), 0) + 1 AS f FROM ledger),
ids AS (
    SELECT wf_id AS old_id, (SELECT f FROM first_id) + row_number() OVER (ORDER BY wf_id) - 1 AS new_id
    FROM (SELECT DISTINCT wf_id FROM postings)),
data AS (
    SELECT i.new_id AS wf_id, 'gl_postings' AS wf_name, p.wf_key,
           CASE WHEN p.memo IS NULL THEN
                json_object('posting_id', p.posting_id, 'account_id', p.account_id,
                            'amount_cents', p.amount_cents, 'currency', p.currency,
                            'posted_at', strftime(p.posted_at, '%Y-%m-%d %H:%M:%S'))::VARCHAR
           ELSE json_object('posting_id', p.posting_id, 'account_id', p.account_id,
                            'amount_cents', p.amount_cents, 'currency', p.currency,
                            'posted_at', strftime(p.posted_at, '%Y-%m-%d %H:%M:%S'),
                            'memo', p.memo)::VARCHAR END AS wf_data
    FROM postings p JOIN ids i ON p.wf_id = i.old_id),
slices AS (
    SELECT wf_id, wf_name, wf_key, count(*) AS cnt, sum(strlen(wf_data)) AS sum_len,
           min(strlen(wf_data)) AS min_len, max(strlen(wf_data)) AS max_len
    FROM data GROUP BY wf_id, wf_name, wf_key),
batches AS (
    SELECT wf_id, '_gp_exchange' AS wf_name, (SELECT k FROM seal) AS wf_key, count(*) + 1 AS cnt,
           sum(sum_len) AS sum_len, min(min_len) AS min_len, max(max_len) AS max_len
    FROM slices GROUP BY wf_id),
manifests AS (SELECT * FROM slices UNION ALL SELECT * FROM batches)
SELECT wf_id, wf_name, wf_key, wf_data FROM data
UNION ALL
SELECT wf_id, '_gp_exchange', (SELECT k FROM seal),
       json_object('type', 'OUT', 'wf_name', wf_name, 'wf_key', wf_key, 'cnt', cnt,
                   'sum_len', CAST(sum_len AS BIGINT), 'min_len', min_len, 'max_len', max_len,
                   'time', '0')::VARCHAR
FROM manifests
