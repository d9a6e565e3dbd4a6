-- Ledger rows and their counts per calendar day in New York and row type.
SELECT CAST((insert_time AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE) AS day, type,
       count(*) AS rows, CAST(sum(cnt) AS BIGINT) AS cnt
FROM ledger GROUP BY ALL
