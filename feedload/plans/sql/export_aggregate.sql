-- Totals of d per (a, b, c), stamped one second after the newest export row.
SELECT a, b, c, count(*) AS rows, sum(d) AS d_sum,
       (SELECT date_trunc('second', max(insert_time)) + INTERVAL 1 SECOND FROM tabular_export) AS insert_time
FROM tabular_export GROUP BY a, b, c
