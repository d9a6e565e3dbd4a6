-- Account balances collapsed per account and version; the last unmatched +1 rows remain.
WITH src AS (
    SELECT wf_key, wf_id, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = 'account_balances'),
rows AS (
    SELECT DISTINCT COALESCE(CASE WHEN json_type(j, '$.account_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.account_id') AS BIGINT) WHEN json_type(j, '$.account_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.account_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.account_id') AS BIGINT) END, CAST(0 AS BIGINT)) AS account_id,
                    COALESCE(CASE WHEN json_type(j, '$.balance_cents') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.balance_cents') AS BIGINT) WHEN json_type(j, '$.balance_cents') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.balance_cents'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.balance_cents') AS BIGINT) END, CAST(0 AS BIGINT)) AS balance_cents,
                    COALESCE(CASE WHEN json_type(j, '$.sign') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.sign') AS INTEGER) WHEN json_type(j, '$.sign') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.sign'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.sign') AS INTEGER) END, CAST(0 AS INTEGER)) AS sign,
                    COALESCE(CASE WHEN json_type(j, '$.version') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.version') AS INTEGER) WHEN json_type(j, '$.version') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.version'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.version') AS INTEGER) END, CAST(0 AS INTEGER)) AS version,
           wf_key, wf_id
    FROM src),
v AS (SELECT * FROM rows WHERE sign IN (1, -1)),
k AS (
    SELECT account_id, version, count(*) FILTER (WHERE sign = 1) - count(*) FILTER (WHERE sign = -1) AS k
    FROM v GROUP BY account_id, version),
ranked AS (
    SELECT v.account_id, v.version, v.balance_cents, v.wf_id, k.k,
           row_number() OVER (PARTITION BY v.account_id, v.version ORDER BY v.wf_id DESC, v.balance_cents DESC) AS rn
    FROM v JOIN k ON v.account_id = k.account_id AND v.version = k.version
    WHERE v.sign = 1)
SELECT account_id, version, balance_cents, wf_id FROM ranked WHERE rn <= k
