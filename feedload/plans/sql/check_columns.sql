-- Column checks of the postings target against fixed thresholds.
WITH m AS (
    SELECT count(*) - count(posting_id) AS pid_null, count(posting_id) - count(DISTINCT posting_id) AS pid_unique,
           count(*) - count(memo) AS memo_null, count(DISTINCT currency) AS cur_distinct,
           min(amount_cents) AS amt_min, max(amount_cents) AS amt_max
    FROM postings)
SELECT 'posting_id' AS column_name, 'null_check' AS check_name, CAST(pid_null AS BIGINT) AS result, COALESCE(pid_null = 0, false) AS is_ok FROM m
UNION ALL SELECT 'posting_id', 'unique_check', pid_unique, COALESCE(pid_unique = 0, false) FROM m
UNION ALL SELECT 'memo', 'null_check', memo_null, COALESCE(memo_null = 0, false) FROM m
UNION ALL SELECT 'currency', 'distinct_check', cur_distinct, COALESCE(cur_distinct <= 10, false) FROM m
UNION ALL SELECT 'amount_cents', 'min', amt_min, COALESCE(amt_min >= -1000000000000, false) FROM m
UNION ALL SELECT 'amount_cents', 'max', amt_max, COALESCE(amt_max <= 1000000000000, false) FROM m
