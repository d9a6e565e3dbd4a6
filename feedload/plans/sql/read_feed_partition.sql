-- One feed's export directory: its staged rows without the feed column.
SELECT wf_id, wf_key, wf_data FROM exchange WHERE wf_name = 'gl_postings'
