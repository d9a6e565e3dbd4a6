-- Newest organisation units with their root, level, path and number of units below.
WITH RECURSIVE units AS (
    SELECT unit_id, (max((wf_id, parent_id, name)))[2] AS parent_id, (max((wf_id, parent_id, name)))[3] AS name
    FROM (SELECT COALESCE(CASE WHEN json_type(j, '$.unit_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.unit_id') AS BIGINT) WHEN json_type(j, '$.unit_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.unit_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.unit_id') AS BIGINT) END, CAST(0 AS BIGINT)) AS unit_id,
                 COALESCE(CASE WHEN json_type(j, '$.parent_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.parent_id') AS BIGINT) WHEN json_type(j, '$.parent_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.parent_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.parent_id') AS BIGINT) END, CAST(0 AS BIGINT)) AS parent_id,
                 COALESCE(CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END, '') AS name,
                 wf_id
          FROM (SELECT wf_id, CASE WHEN json_valid(wf_data) THEN wf_data END AS j FROM exchange WHERE wf_name = 'org_units'))
    WHERE unit_id <> 0
    GROUP BY unit_id),
tree AS (
    SELECT unit_id, [unit_id] AS path FROM units WHERE parent_id NOT IN (SELECT unit_id FROM units)
    UNION ALL
    SELECT u.unit_id, list_append(t.path, u.unit_id) FROM units u JOIN tree t ON u.parent_id = t.unit_id),
below AS (SELECT unnest(path) AS unit_id, count(*) - 1 AS units_below FROM tree GROUP BY 1)
SELECT unit_id, parent_id, name, path[1] AS root_id, len(path)::INT AS level, path, units_below
FROM units LEFT JOIN tree USING (unit_id) LEFT JOIN below USING (unit_id)
