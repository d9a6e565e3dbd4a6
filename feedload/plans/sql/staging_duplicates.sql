-- Staged data rows present more than once, with their number of copies.
SELECT wf_id, wf_name, wf_key, wf_data, count(*) AS copies
FROM exchange
WHERE wf_name <> '_gp_exchange'
GROUP BY wf_id, wf_name, wf_key, wf_data
HAVING count(*) > 1
