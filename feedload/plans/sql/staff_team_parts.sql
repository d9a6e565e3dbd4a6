-- Full name, untrimmed team parts and a constant source.
SELECT id, first_name || ' ' || second_name AS full_name,
       CASE WHEN team IS NOT NULL THEN string_split(team, ',')[1] END AS area,
       CASE WHEN len(string_split(team, ',')) >= 2 THEN string_split(team, ',')[2] END AS zone,
       'staff' AS source
FROM staff
