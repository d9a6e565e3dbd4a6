-- Staged payloads their feed's spec cannot read, with the first offending field.
WITH spec AS (
    SELECT feed, unnest(field_names) AS field, unnest(field_types) AS ftype,
           unnest(range(len(field_names))) AS pos
    FROM feed_specs WHERE feed <> '_gp_exchange'),
rows AS (
    SELECT wf_id, wf_name, wf_key, wf_data, count(*) AS copies, CASE WHEN json_valid(wf_data) THEN wf_data END AS j
    FROM exchange WHERE wf_name IN (SELECT feed FROM feed_specs WHERE feed <> '_gp_exchange')
    GROUP BY wf_id, wf_name, wf_key, wf_data),
unparsable AS (
    SELECT wf_id, wf_name, wf_key, wf_data, 'unparsable' AS defect, CAST(NULL AS VARCHAR) AS field, copies
    FROM rows WHERE j IS NULL OR json_type(j) <> 'OBJECT'),
checked AS (
    SELECT r.wf_id, r.wf_name, r.wf_key, r.wf_data, r.copies, f.pos, f.field,
        CASE
            WHEN json_type(j, '$.' || f.field) IS NULL OR json_type(j, '$.' || f.field) = 'NULL' THEN 'missing_field'
            WHEN f.ftype = 'long' AND NOT (json_type(j, '$.' || f.field) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.' || f.field) AS BIGINT) IS NOT NULL
                 OR json_type(j, '$.' || f.field) = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.' || f.field), '-?[0-9]+') AND TRY_CAST(json_extract_string(j, '$.' || f.field) AS BIGINT) IS NOT NULL) THEN 'bad_value'
            WHEN f.ftype = 'int' AND NOT (json_type(j, '$.' || f.field) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.' || f.field) AS INTEGER) IS NOT NULL
                 OR json_type(j, '$.' || f.field) = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.' || f.field), '-?[0-9]+') AND TRY_CAST(json_extract_string(j, '$.' || f.field) AS INTEGER) IS NOT NULL) THEN 'bad_value'
            WHEN f.ftype = 'string' AND json_type(j, '$.' || f.field) <> 'VARCHAR' THEN 'bad_value'
            WHEN f.ftype = 'date' AND NOT (json_type(j, '$.' || f.field) = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.' || f.field), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND TRY_CAST(json_extract_string(j, '$.' || f.field) AS DATE) IS NOT NULL) THEN 'bad_value'
            WHEN f.ftype = 'timestamp' AND NOT (json_type(j, '$.' || f.field) = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(j, '$.' || f.field), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND TRY_CAST(json_extract_string(j, '$.' || f.field) AS TIMESTAMP) IS NOT NULL) THEN 'bad_value'
            WHEN f.ftype NOT IN ('long', 'int', 'string', 'date', 'timestamp') THEN 'bad_value'
        END AS defect
    FROM rows r JOIN spec f ON r.wf_name = f.feed
    WHERE r.j IS NOT NULL AND json_type(r.j) = 'OBJECT'),
firsts AS (
    SELECT wf_id, wf_name, wf_key, wf_data, defect, field, copies FROM (
        SELECT *, row_number() OVER (PARTITION BY wf_id, wf_name, wf_key, wf_data ORDER BY pos) AS rn
        FROM checked WHERE defect IS NOT NULL)
    WHERE rn = 1)
SELECT * FROM unparsable
UNION ALL
SELECT * FROM firsts
