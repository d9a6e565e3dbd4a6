-- Per ledger slice: newest declared count against newest audited count.
WITH led AS (
    SELECT *, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM ledger WHERE wf_name <> '_gp_exchange'),
d AS (
    SELECT wf_id, wf_name, wf_key, cnt AS declared FROM (
        SELECT wf_id, wf_name, COALESCE(CASE WHEN json_type(j, '$.wf_key') = 'VARCHAR' THEN json_extract_string(j, '$.wf_key') END, '') AS wf_key, cnt,
               row_number() OVER (PARTITION BY wf_id, wf_name, COALESCE(CASE WHEN json_type(j, '$.wf_key') = 'VARCHAR' THEN json_extract_string(j, '$.wf_key') END, '')
                                  ORDER BY insert_time DESC, cnt DESC) AS rn
        FROM led WHERE type = 'GP_OUT')
    WHERE rn = 1),
l AS (
    SELECT wf_id, wf_name, wf_key, cnt AS loaded FROM (
        SELECT wf_id, wf_name, wf_key, cnt,
               row_number() OVER (PARTITION BY wf_id, wf_name, wf_key ORDER BY insert_time DESC, cnt DESC) AS rn
        FROM led WHERE type = 'CH_IN')
    WHERE rn = 1)
SELECT COALESCE(d.wf_id, l.wf_id) AS wf_id, COALESCE(d.wf_name, l.wf_name) AS wf_name,
       COALESCE(d.wf_key, l.wf_key) AS wf_key, d.declared, l.loaded,
       CASE WHEN d.declared IS NULL THEN 'undeclared' WHEN l.loaded IS NULL THEN 'not_loaded'
            WHEN l.loaded = d.declared THEN 'ok' WHEN l.loaded < d.declared THEN 'short' ELSE 'over' END AS status
FROM d FULL JOIN l ON d.wf_id = l.wf_id AND d.wf_name = l.wf_name AND d.wf_key = l.wf_key
