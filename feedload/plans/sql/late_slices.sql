-- Staged daily slices sealed more than three days after their date.
WITH seal AS (
    SELECT COALESCE(s.wf_id, l.wf_id) AS wf_id, COALESCE(s.k, l.k) AS seal_key
    FROM (SELECT wf_id, max(wf_key) AS k FROM exchange WHERE wf_name = '_gp_exchange' GROUP BY wf_id) s
    FULL JOIN (SELECT wf_id, max(wf_key) AS k FROM ledger WHERE type = 'GP_OUT' GROUP BY wf_id) l
    ON s.wf_id = l.wf_id),
sl AS (
    SELECT wf_id, wf_name, wf_key, count(*) AS rows FROM exchange
    WHERE wf_name <> '_gp_exchange' AND regexp_full_match(wf_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    GROUP BY wf_id, wf_name, wf_key),
j AS (
    SELECT sl.*, TRY_CAST(substr(seal.seal_key, 1, 10) AS DATE) AS seal_date
    FROM sl JOIN seal ON sl.wf_id = seal.wf_id)
SELECT wf_id, wf_name, wf_key, seal_date, CAST(seal_date - TRY_CAST(wf_key AS DATE) AS INTEGER) AS lag_days, rows
FROM j
WHERE seal_date - TRY_CAST(wf_key AS DATE) > 3
