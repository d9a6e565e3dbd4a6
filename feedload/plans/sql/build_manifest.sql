-- Per batch, feed and slice of the staged data rows: count and payload byte lengths.
SELECT wf_id, wf_name, wf_key, count(*) AS cnt,
       CAST(sum(strlen(wf_data)) AS BIGINT) AS sum_len,
       CAST(min(strlen(wf_data)) AS BIGINT) AS min_len,
       CAST(max(strlen(wf_data)) AS BIGINT) AS max_len
FROM exchange
WHERE wf_name <> '_gp_exchange'
GROUP BY wf_id, wf_name, wf_key
