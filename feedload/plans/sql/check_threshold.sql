-- The hot feed's share of staged data rows within 0.05 and 0.2.
WITH s AS (
    SELECT CASE WHEN count(*) = 0 THEN NULL
                ELSE CAST(count(*) FILTER (WHERE wf_name = 'gl_postings') AS DOUBLE) / count(*) END AS value
    FROM exchange WHERE wf_name <> '_gp_exchange')
SELECT value, 0.05 AS low, 0.2 AS high, COALESCE(value >= 0.05 AND value <= 0.2, false) AS is_ok FROM s
