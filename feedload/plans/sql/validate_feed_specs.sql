-- Problems of the feed specs that must stop a run before any write.
WITH s AS (
    SELECT *, COALESCE(key_cols, []) AS keys, COALESCE(field_names, []) AS names,
           COALESCE(field_types, []) AS types FROM feed_specs),
p AS (
    SELECT feed, 'unknown_mode' AS problem FROM s
    WHERE mode IS NOT NULL AND mode NOT IN ('optimize', 'drop', 'delete', 'truncate')
    UNION ALL
    SELECT feed, 'unknown_policy' FROM s WHERE merge_policy IS NOT NULL
        AND merge_policy NOT IN ('replacing', 'summing', 'aggregating', 'collapsing', 'versioned_collapsing')
    UNION ALL
    SELECT feed, 'policy_mode_mismatch' FROM s
    WHERE (merge_policy IS NOT NULL AND (mode IS NULL OR mode <> 'optimize'))
       OR (mode = 'optimize' AND merge_policy IS NULL)
    UNION ALL
    SELECT feed, 'missing_sign' FROM s
    WHERE merge_policy IN ('collapsing', 'versioned_collapsing') AND sign_col IS NULL
    UNION ALL
    SELECT feed, 'missing_version' FROM s WHERE merge_policy = 'versioned_collapsing' AND version_col IS NULL
    UNION ALL
    SELECT feed, 'missing_key' FROM s WHERE mode IN ('drop', 'delete') AND len(keys) = 0
    UNION ALL
    SELECT feed, 'unknown_column' FROM s
    WHERE len(list_filter(list_concat(keys, list_filter([version_col, sign_col], lambda x: x IS NOT NULL)),
                          lambda c: NOT list_contains(list_concat(names, ['wf_key', 'wf_id', 'insert_time', 'manifest_wf_key']), c))) > 0
    UNION ALL
    SELECT feed, 'field_mismatch' FROM s
    WHERE len(names) <> len(types)
       OR len(list_filter(types, lambda t: t NOT IN ('long', 'int', 'string', 'date', 'timestamp'))) > 0)
SELECT feed, problem FROM p
