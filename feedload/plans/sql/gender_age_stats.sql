-- Count and youngest age per gender value.
SELECT profile.gender AS gender, count(*) AS n, min(CASE WHEN regexp_full_match(trim(profile.age, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(profile.age, ' ') AS INTEGER) END) AS min_age FROM staff GROUP BY 1
