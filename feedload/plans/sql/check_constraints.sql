-- Not-null and primary-key violations of the postings target.
SELECT 'not_null' AS kind, 'posting_id' AS columns, count(*) - count(posting_id) AS violations FROM postings
UNION ALL SELECT 'not_null', 'currency', count(*) - count(currency) FROM postings
UNION ALL SELECT 'not_null', 'memo', count(*) - count(memo) FROM postings
UNION ALL SELECT 'not_null', 'posted_at', count(*) - count(posted_at) FROM postings
UNION ALL SELECT 'key_null', 'posting_id,wf_id', count(*) FILTER (WHERE posting_id IS NULL OR wf_id IS NULL) FROM postings
UNION ALL SELECT 'key_duplicate', 'posting_id,wf_id',
    (SELECT count(*) FROM (SELECT posting_id, wf_id FROM postings GROUP BY ALL HAVING count(*) > 1))
