-- Monthly statements per account and currency, quiet months included, from the newest postings.
WITH newest AS (
    SELECT *, row_number() OVER (
        PARTITION BY posting_id
        ORDER BY wf_id DESC NULLS LAST, insert_time DESC NULLS LAST, amount_cents DESC NULLS LAST,
                 account_id DESC NULLS LAST, currency DESC NULLS LAST, posted_at DESC NULLS LAST,
                 memo DESC NULLS LAST, wf_key DESC NULLS LAST) AS rn
    FROM postings),
amounts AS (
    SELECT account_id,
           translate(trim(currency, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS currency,
           date_trunc('month', CASE WHEN posted_at = TIMESTAMP '1970-01-01' THEN insert_time
                                    ELSE posted_at END)::DATE AS month,
           amount_cents
    FROM newest WHERE rn = 1),
spans AS (
    SELECT account_id, currency, unnest(generate_series(min(month)::TIMESTAMP, max(month)::TIMESTAMP,
                                                        INTERVAL 1 MONTH))::DATE AS month
    FROM amounts GROUP BY account_id, currency),
months AS (
    SELECT s.account_id, s.currency, s.month, count(a.amount_cents) AS postings,
           coalesce(sum(a.amount_cents), 0)::BIGINT AS moved
    FROM spans s LEFT JOIN amounts a USING (account_id, currency, month)
    GROUP BY ALL),
balances AS (
    SELECT *, row_number() OVER w AS statement_no, (sum(moved) OVER w)::BIGINT AS closing
    FROM months WINDOW w AS (PARTITION BY account_id, currency ORDER BY month))
SELECT account_id, currency, month, statement_no, postings, closing - moved AS opening_cents,
       moved AS moved_cents, closing AS closing_cents,
       account_id || ';' || strftime(month, '%Y-%m') || ';' || currency || ';'
       || CASE WHEN closing < 0 THEN '-' ELSE '' END || (abs(closing) // 100) || '.'
       || lpad((abs(closing) % 100)::VARCHAR, 2, '0') AS line
FROM balances
