-- Row predicates on every postings row, plus a non-empty table.
WITH c AS (
    SELECT count(*) FILTER (WHERE NOT COALESCE(posting_id > 0, false)) AS a,
           count(*) FILTER (WHERE NOT COALESCE(amount_cents <> 0, false)) AS b,
           count(*) FILTER (WHERE NOT COALESCE(memo <> '', false)) AS c,
           count(*) FILTER (WHERE NOT COALESCE(posted_at > TIMESTAMP '1970-01-01 00:00:00', false)) AS d,
           CASE WHEN count(*) > 0 THEN 0 ELSE 1 END AS e
    FROM postings)
SELECT 'positive_id' AS check_name, CAST(a AS BIGINT) AS failing, a = 0 AS is_ok FROM c
UNION ALL SELECT 'nonzero_amount', b, b = 0 FROM c
UNION ALL SELECT 'memo_present', c, c = 0 FROM c
UNION ALL SELECT 'posted_after_epoch', d, d = 0 FROM c
UNION ALL SELECT 'has_rows', e, e = 0 FROM c
