-- Departments without ids above 30, plus the ten reserve rows.
SELECT id, dep_name FROM departments WHERE NOT COALESCE(id > 30, false)
UNION ALL
SELECT i AS id, 'Reserve ' || i AS dep_name FROM range(31, 41) t(i)
