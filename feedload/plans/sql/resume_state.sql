-- Per staged batch: check normally, resume from ledger manifests, or hold.
WITH b AS (
    SELECT wf_id, count(*) FILTER (WHERE wf_name <> '_gp_exchange') AS data_rows,
           count(*) FILTER (WHERE wf_name = '_gp_exchange') > 0 AS has_control
    FROM exchange GROUP BY wf_id),
d AS (
    SELECT DISTINCT wf_id FROM ledger WHERE type = 'GP_OUT' AND wf_name = '_gp_exchange')
SELECT b.wf_id, b.data_rows, b.has_control, d.wf_id IS NOT NULL AS declared,
       CASE WHEN b.has_control THEN 'check' WHEN d.wf_id IS NOT NULL THEN 'resume' ELSE 'hold' END AS action
FROM b LEFT JOIN d ON b.wf_id = d.wf_id
WHERE b.data_rows > 0
