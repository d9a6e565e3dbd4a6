-- Staged data feeds, whether a spec handles them, and the spec's mode.
SELECT f.wf_name, s.feed IS NOT NULL AS routed, s.mode
FROM (SELECT DISTINCT wf_name FROM exchange WHERE wf_name <> '_gp_exchange') f
LEFT JOIN feed_specs s ON s.feed = f.wf_name
