-- Distinct values of the three sent tables as text, nulls as the loader's defaults.
SELECT DISTINCT 'staff' AS feed,
       [CAST(id AS VARCHAR), COALESCE(first_name, ''), COALESCE(second_name, ''), COALESCE(team, ''),
        CAST(COALESCE(salary, 0) AS VARCHAR), COALESCE(profile.gender, ''), COALESCE(profile.age, ''),
        CAST(COALESCE(dep_id, 0) AS VARCHAR)] AS "values"
FROM staff
UNION ALL
SELECT DISTINCT 'departments', [CAST(id AS VARCHAR), COALESCE(dep_name, '')] FROM departments
UNION ALL
SELECT DISTINCT 'gl_postings',
       [CAST(posting_id AS VARCHAR), CAST(account_id AS VARCHAR), CAST(amount_cents AS VARCHAR),
        COALESCE(currency, ''), strftime(posted_at, '%Y-%m-%d %H:%M:%S'), COALESCE(memo, '')]
FROM postings
