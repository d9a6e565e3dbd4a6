-- The department-by-gender counts in long form, zeros kept.
WITH p AS (
    SELECT dep_id, count(*) FILTER (WHERE profile.gender = 'F') AS f_count,
           count(*) FILTER (WHERE profile.gender = 'M') AS m_count
    FROM staff GROUP BY dep_id)
SELECT dep_id, 'F' AS gender, f_count AS n FROM p
UNION ALL
SELECT dep_id, 'M', m_count FROM p
