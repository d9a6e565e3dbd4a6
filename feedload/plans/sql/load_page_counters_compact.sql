-- page_counters target after summing compaction; batch and slice are those of the newest row.
WITH src AS (
    SELECT wf_key, wf_id, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = 'page_counters'),
rows AS (
    SELECT DISTINCT (SELECT COALESCE(date_trunc('second', max(t)) + INTERVAL 1 SECOND, TIMESTAMP '1970-01-01 00:00:01') FROM (SELECT insert_time AS t FROM ledger UNION ALL SELECT insert_time FROM postings)) AS insert_time,
           COALESCE(CASE WHEN json_type(j, '$.page') = 'VARCHAR' THEN json_extract_string(j, '$.page') END, '') AS page,
           COALESCE(CASE WHEN json_type(j, '$.day') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.day'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(json_extract_string(j, '$.day') AS DATE) END, DATE '1970-01-01') AS day,
           COALESCE(CASE WHEN json_type(j, '$.hits') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.hits') AS BIGINT) WHEN json_type(j, '$.hits') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.hits'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.hits') AS BIGINT) END, CAST(0 AS BIGINT)) AS hits,
           COALESCE(CASE WHEN json_type(j, '$.bytes') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.bytes') AS BIGINT) WHEN json_type(j, '$.bytes') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.bytes'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.bytes') AS BIGINT) END, CAST(0 AS BIGINT)) AS bytes,
           wf_key, wf_id
    FROM src)
SELECT max(insert_time) AS insert_time, page, day, CAST(sum(hits) AS BIGINT) AS hits,
       CAST(sum(bytes) AS BIGINT) AS bytes, struct_extract(max({'id': wf_id, 'k': wf_key}), 'k') AS wf_key, max(wf_id) AS wf_id
FROM rows GROUP BY page, day
HAVING NOT (sum(hits) = 0 AND sum(bytes) = 0)
