-- Calendar days with no slice per daily feed, across staging and ledger history.
WITH led AS (
    SELECT wf_name, type, wf_key, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM ledger),
keys AS (
    SELECT wf_name, wf_key AS k FROM exchange WHERE wf_name <> '_gp_exchange'
    UNION ALL
    SELECT wf_name, CASE WHEN json_type(j, '$.wf_key') = 'VARCHAR' THEN json_extract_string(j, '$.wf_key') END FROM led WHERE type = 'GP_OUT'
    UNION ALL
    SELECT wf_name, wf_key FROM led WHERE type = 'CH_IN'),
days AS (
    SELECT DISTINCT wf_name, TRY_CAST(k AS DATE) AS day FROM keys
    WHERE regexp_full_match(k, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(k AS DATE) IS NOT NULL),
feeds AS (
    SELECT DISTINCT wf_name FROM exchange WHERE wf_name <> '_gp_exchange'),
ranges AS (
    SELECT d.wf_name, min(day) AS lo, max(day) AS hi FROM days d JOIN feeds f ON d.wf_name = f.wf_name
    GROUP BY d.wf_name),
cal AS (
    SELECT wf_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM ranges)
SELECT c.wf_name, c.day FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.wf_name = c.wf_name AND d.day = c.day)
