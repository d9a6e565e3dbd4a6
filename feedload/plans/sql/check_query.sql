-- Staging volumes, each of which must be truthy.
SELECT data_rows, control_rows, batches,
       COALESCE(data_rows <> 0 AND control_rows <> 0 AND batches <> 0, false) AS is_ok
FROM (SELECT count(*) FILTER (WHERE wf_name <> '_gp_exchange') AS data_rows,
             count(*) FILTER (WHERE wf_name = '_gp_exchange') AS control_rows,
             count(DISTINCT wf_id) AS batches
      FROM exchange)
