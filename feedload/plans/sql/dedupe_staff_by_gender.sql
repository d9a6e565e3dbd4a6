-- One staff row per gender value, the one with the smallest id.
SELECT gender, id, first_name, second_name FROM (
    SELECT profile.gender AS gender, id, first_name, second_name,
           row_number() OVER (PARTITION BY profile.gender ORDER BY id) AS rn
    FROM staff)
WHERE rn = 1
