-- Distinct staged control rows, plus one receipt per batch and seal key.
WITH lt AS (SELECT (SELECT COALESCE(date_trunc('second', max(insert_time)) + INTERVAL 1 SECOND, TIMESTAMP '1970-01-01 00:00:01') FROM ledger) AS t),
raw AS (
    SELECT DISTINCT wf_id, wf_name, wf_key, wf_data FROM exchange WHERE wf_name = '_gp_exchange'),
rec AS (
    SELECT wf_id, wf_key, count(*) AS c, sum(strlen(wf_data)) AS s, min(strlen(wf_data)) AS mn,
           max(strlen(wf_data)) AS mx
    FROM raw GROUP BY wf_id, wf_key)
SELECT lt.t AS insert_time, wf_id, wf_name, wf_key, wf_data FROM raw, lt
UNION ALL
SELECT lt.t, wf_id, '_CH_EXCHANGE', strftime(lt.t, '%Y-%m-%d %H:%M:%S'),
       '{"wf_name":"_gp_exchange","wf_key":"' || wf_key || '","cnt":"' || c || '","sum_len":"' || s
       || '","min_len":"' || mn || '","max_len":"' || mx || '","time":"0","source":"exchange","type":"CH_IN"}'
FROM rec, lt
