-- Per feed of staging: rows and the range and distinct count of batch ids and slice keys.
SELECT wf_name, count(*) AS row_cnt, min(wf_id) AS min_id, max(wf_id) AS max_id,
       count(DISTINCT wf_id) AS cnt_id, min(wf_key) AS min_key, max(wf_key) AS max_key,
       count(DISTINCT wf_key) AS cnt_key
FROM exchange
GROUP BY wf_name
