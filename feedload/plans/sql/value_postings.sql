-- Loaded postings valued at the newest exchange rate of their currency not after their time.
WITH loaded AS (
    WITH src AS (
        SELECT wf_key, wf_id, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = 'gl_postings'),
    incoming AS (
        SELECT DISTINCT (SELECT COALESCE(date_trunc('second', max(t)) + INTERVAL 1 SECOND, TIMESTAMP '1970-01-01 00:00:01') FROM (SELECT insert_time AS t FROM ledger UNION ALL SELECT insert_time FROM postings)) AS insert_time,
               COALESCE(CASE WHEN json_type(j, '$.posting_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.posting_id') AS BIGINT) WHEN json_type(j, '$.posting_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.posting_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.posting_id') AS BIGINT) END, CAST(0 AS BIGINT)) AS posting_id,
               COALESCE(CASE WHEN json_type(j, '$.account_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.account_id') AS BIGINT) WHEN json_type(j, '$.account_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.account_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.account_id') AS BIGINT) END, CAST(0 AS BIGINT)) AS account_id,
               COALESCE(CASE WHEN json_type(j, '$.amount_cents') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.amount_cents') AS BIGINT) WHEN json_type(j, '$.amount_cents') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.amount_cents'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.amount_cents') AS BIGINT) END, CAST(0 AS BIGINT)) AS amount_cents,
               COALESCE(CASE WHEN json_type(j, '$.currency') = 'VARCHAR' THEN json_extract_string(j, '$.currency') END, '') AS currency,
               COALESCE(CASE WHEN json_type(j, '$.posted_at') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.posted_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(json_extract_string(j, '$.posted_at') AS TIMESTAMP) END, TIMESTAMP '1970-01-01 00:00:00') AS posted_at,
               COALESCE(CASE WHEN json_type(j, '$.memo') = 'VARCHAR' THEN json_extract_string(j, '$.memo') END, '') AS memo,
               wf_key, wf_id
        FROM src),
    allrows AS (SELECT * FROM postings UNION ALL SELECT * FROM incoming)
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY posting_id
            ORDER BY wf_id DESC NULLS LAST, insert_time DESC NULLS LAST, amount_cents DESC NULLS LAST,
                     account_id DESC NULLS LAST, currency DESC NULLS LAST, posted_at DESC NULLS LAST,
                     memo DESC NULLS LAST, wf_key DESC NULLS LAST) AS rn
        FROM allrows)
    WHERE rn = 1),
rates AS (
    SELECT translate(trim(currency, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code, ts, max((wf_id, rate_micro)) AS newest
    FROM (SELECT COALESCE(CASE WHEN json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ts'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(json_extract_string(j, '$.ts') AS TIMESTAMP) END, TIMESTAMP '1970-01-01 00:00:00') AS ts,
                 COALESCE(CASE WHEN json_type(j, '$.currency') = 'VARCHAR' THEN json_extract_string(j, '$.currency') END, '') AS currency,
                 COALESCE(CASE WHEN json_type(j, '$.rate_micro') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.rate_micro') AS BIGINT) WHEN json_type(j, '$.rate_micro') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.rate_micro'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.rate_micro') AS BIGINT) END, CAST(0 AS BIGINT)) AS rate_micro,
                 wf_id
          FROM (SELECT wf_id, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = 'fx_rates'))
    WHERE ts <> TIMESTAMP '1970-01-01' AND rate_micro > 0 AND trim(currency, ' ') <> ''
    GROUP BY ALL),
valued AS (
    SELECT p.*, r.ts AS rate_ts, r.newest[2] AS rate_micro
    FROM (SELECT *, translate(trim(currency, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code FROM loaded) p
    ASOF LEFT JOIN rates r ON p.code = r.code AND p.posted_at >= r.ts)
SELECT posting_id, posted_at, currency, amount_cents, rate_ts, rate_micro,
       (sign(amount_cents) * ((abs(amount_cents::HUGEINT) * rate_micro + 500000) // 1000000))::BIGINT AS value_cents
FROM valued
