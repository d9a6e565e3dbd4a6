-- id plus salary as a 64-bit integer.
SELECT id, id + CAST(salary AS BIGINT) AS id_plus_salary FROM staff
