-- Salary plus age as decimal text.
SELECT id, CAST(CAST(salary AS BIGINT) + CASE WHEN regexp_full_match(trim(profile.age, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(profile.age, ' ') AS INTEGER) END AS VARCHAR) AS total FROM staff
