-- Partial latency states combined per service and day.
WITH src AS (
    SELECT wf_key, wf_id, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = 'latency_states'),
rows AS (
    SELECT DISTINCT COALESCE(CASE WHEN json_type(j, '$.service') = 'VARCHAR' THEN json_extract_string(j, '$.service') END, '') AS service,
                    COALESCE(CASE WHEN json_type(j, '$.day') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.day'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(json_extract_string(j, '$.day') AS DATE) END, DATE '1970-01-01') AS day,
                    COALESCE(CASE WHEN json_type(j, '$.sum_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.sum_ms') AS BIGINT) WHEN json_type(j, '$.sum_ms') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.sum_ms'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.sum_ms') AS BIGINT) END, CAST(0 AS BIGINT)) AS sum_ms,
                    COALESCE(CASE WHEN json_type(j, '$.cnt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.cnt') AS BIGINT) WHEN json_type(j, '$.cnt') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.cnt'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.cnt') AS BIGINT) END, CAST(0 AS BIGINT)) AS cnt,
                    COALESCE(CASE WHEN json_type(j, '$.min_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.min_ms') AS BIGINT) WHEN json_type(j, '$.min_ms') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.min_ms'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.min_ms') AS BIGINT) END, CAST(0 AS BIGINT)) AS min_ms,
                    COALESCE(CASE WHEN json_type(j, '$.max_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.max_ms') AS BIGINT) WHEN json_type(j, '$.max_ms') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.max_ms'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.max_ms') AS BIGINT) END, CAST(0 AS BIGINT)) AS max_ms,
           wf_key, wf_id
    FROM src)
SELECT service, day, CAST(sum(sum_ms) AS BIGINT) AS sum_ms, CAST(sum(cnt) AS BIGINT) AS cnt,
       min(min_ms) AS min_ms, max(max_ms) AS max_ms,
       CASE WHEN sum(cnt) = 0 THEN NULL ELSE CAST(sum(sum_ms) AS DOUBLE) / CAST(sum(cnt) AS DOUBLE) END AS avg_ms
FROM rows GROUP BY service, day
