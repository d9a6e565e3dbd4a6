-- Declared daily volume on the latest day against seven days earlier.
WITH daily AS (
    SELECT CAST(insert_time AS DATE) AS day, sum(cnt) AS v FROM ledger
    WHERE type = 'GP_OUT' AND wf_name <> '_gp_exchange' GROUP BY 1),
cur AS (SELECT max(day) AS cur_date FROM daily),
pair AS (
    SELECT cur.cur_date,
           CAST(COALESCE((SELECT v FROM daily WHERE day = cur.cur_date), 0) AS BIGINT) AS cur_value,
           CAST(COALESCE((SELECT v FROM daily WHERE day = cur.cur_date - 7), 0) AS BIGINT) AS ref_value
    FROM cur)
SELECT CAST(cur_date - 7 AS DATE) AS ref_date, ref_value, cur_date, cur_value,
       CASE WHEN cur_value = 0 OR ref_value = 0 THEN NULL
            ELSE CAST(greatest(cur_value, ref_value) AS DOUBLE) / least(cur_value, ref_value) END AS ratio,
       CASE WHEN cur_value = 0 OR ref_value = 0 THEN true
            ELSE CAST(greatest(cur_value, ref_value) AS DOUBLE) / least(cur_value, ref_value) < 1.5 END AS is_ok
FROM pair
