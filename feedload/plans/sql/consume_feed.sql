-- Staging without the gl_postings batches it holds; every other row unchanged.
SELECT wf_id, wf_name, wf_key, wf_data FROM exchange WHERE wf_name <> 'gl_postings'
