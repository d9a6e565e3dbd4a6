-- The staging export read back whole equals the staged data rows.
SELECT wf_id, wf_name, wf_key, wf_data FROM exchange WHERE wf_name <> '_gp_exchange'
