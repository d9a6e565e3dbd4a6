-- Staff with null numbers as 0 and null text as ''.
SELECT id, first_name, second_name, COALESCE(team, '') AS team, COALESCE(salary, 0) AS salary,
       profile, COALESCE(dep_id, 0) AS dep_id
FROM staff
