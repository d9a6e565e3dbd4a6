-- Staff over 30 or whose team contains a lower-case 'a'.
SELECT id, first_name, second_name, team FROM staff
WHERE COALESCE(CASE WHEN regexp_full_match(trim(profile.age, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(profile.age, ' ') AS INTEGER) END > 30, false) OR COALESCE(contains(team, 'a'), false)
