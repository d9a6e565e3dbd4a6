-- Staff older than 30 by the profile's text age; false when unreadable.
SELECT id, CASE WHEN regexp_full_match(trim(profile.age, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(profile.age, ' ') AS INTEGER) END AS age, COALESCE(CASE WHEN regexp_full_match(trim(profile.age, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(profile.age, ' ') AS INTEGER) END > 30, false) AS over_30 FROM staff
