-- Arrival status: failed on an empty data slice key, ready once control rows exist.
SELECT CASE WHEN EXISTS (SELECT 1 FROM exchange WHERE wf_name <> '_gp_exchange' AND wf_key = '') THEN 'failed'
            WHEN EXISTS (SELECT 1 FROM exchange WHERE wf_name = '_gp_exchange') THEN 'ready'
            ELSE 'waiting' END AS status
