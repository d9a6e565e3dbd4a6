-- Staff whose department id matches no department.
SELECT id, dep_id FROM staff s
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.id = s.dep_id)
