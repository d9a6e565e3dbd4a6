-- Each feed target's column layout from its spec.
WITH cols AS (
    SELECT feed, target,
           list_concat(['insert_time'], field_names, ['wf_key', 'wf_id']) AS names,
           list_concat(['timestamp_ntz'],
                       list_transform(field_types, lambda t: CASE t WHEN 'long' THEN 'bigint' WHEN 'int' THEN 'int'
                           WHEN 'string' THEN 'string' WHEN 'date' THEN 'date' WHEN 'timestamp' THEN 'timestamp_ntz' END),
                       ['string', 'bigint']) AS types
    FROM feed_specs)
SELECT feed, target, CAST(unnest(range(1, len(names) + 1)) AS INTEGER) AS position,
       unnest(names) AS column_name, unnest(types) AS spark_type
FROM cols
