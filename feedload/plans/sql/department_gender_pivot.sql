-- Staff counts per department by gender 'F' and 'M'.
SELECT dep_id, count(*) FILTER (WHERE profile.gender = 'F') AS f_count,
       count(*) FILTER (WHERE profile.gender = 'M') AS m_count
FROM staff GROUP BY dep_id
