-- stock_moves target after collapsing: the last surviving +1 row per SKU and warehouse.
WITH src AS (
    SELECT wf_key, wf_id, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = 'stock_moves'),
rows AS (
    SELECT DISTINCT (SELECT COALESCE(date_trunc('second', max(t)) + INTERVAL 1 SECOND, TIMESTAMP '1970-01-01 00:00:01') FROM (SELECT insert_time AS t FROM ledger UNION ALL SELECT insert_time FROM postings)) AS insert_time,
           COALESCE(CASE WHEN json_type(j, '$.sku') = 'VARCHAR' THEN json_extract_string(j, '$.sku') END, '') AS sku,
           COALESCE(CASE WHEN json_type(j, '$.warehouse') = 'VARCHAR' THEN json_extract_string(j, '$.warehouse') END, '') AS warehouse,
           COALESCE(CASE WHEN json_type(j, '$.qty') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.qty') AS INTEGER) WHEN json_type(j, '$.qty') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.qty'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.qty') AS INTEGER) END, CAST(0 AS INTEGER)) AS qty,
           COALESCE(CASE WHEN json_type(j, '$.sign') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.sign') AS INTEGER) WHEN json_type(j, '$.sign') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.sign'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.sign') AS INTEGER) END, CAST(0 AS INTEGER)) AS sign,
           wf_key, wf_id
    FROM src),
v AS (SELECT * FROM rows WHERE sign IN (1, -1)),
agg AS (
    SELECT sku, warehouse, count(*) FILTER (WHERE sign = 1) AS p, count(*) FILTER (WHERE sign = -1) AS m,
           arg_max(sign, (wf_id, qty, sign)) AS last_sign
    FROM v GROUP BY sku, warehouse),
lastpos AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sku, warehouse
            ORDER BY wf_id DESC, qty DESC, insert_time DESC, wf_key DESC) AS rn
        FROM v WHERE sign = 1)
    WHERE rn = 1)
SELECT l.insert_time, l.sku, l.warehouse, l.qty, l.sign, l.wf_key, l.wf_id
FROM agg a JOIN lastpos l ON a.sku = l.sku AND a.warehouse = l.warehouse
WHERE a.p > a.m OR (a.p = a.m AND a.last_sign = 1)
