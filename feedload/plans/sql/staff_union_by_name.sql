-- Two staff selections united by name, the missing flag as NULL, duplicates removed.
SELECT DISTINCT * FROM (
    SELECT id, first_name, second_name, dep_id, COALESCE(CASE WHEN regexp_full_match(trim(profile.age, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(profile.age, ' ') AS INTEGER) END > 30, false) AS over_30
    FROM staff WHERE dep_id <= 20
    UNION ALL
    SELECT id, first_name, second_name, dep_id, CAST(NULL AS BOOLEAN) FROM staff WHERE salary >= 5000)
