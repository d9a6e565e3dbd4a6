-- Staging's control rows when any exist, otherwise the ledger's declared rows.
SELECT wf_id, wf_name, wf_key, wf_data, 'staging' AS source FROM exchange
WHERE wf_name = '_gp_exchange'
UNION ALL
SELECT wf_id, '_gp_exchange', wf_key, wf_data, 'ledger' FROM ledger
WHERE type = 'GP_OUT' AND NOT EXISTS (SELECT 1 FROM exchange WHERE wf_name = '_gp_exchange')
