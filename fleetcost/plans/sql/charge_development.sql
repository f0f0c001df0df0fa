-- uses: ledger_clean, month_sort_key
WITH lines AS (
    SELECT c.month, c.amount,
           CAST(year(l.at) * 12 + month(l.at) - k.year * 12 - k.month_no AS INTEGER) AS delay
    FROM ledger_clean c
    JOIN (SELECT DISTINCT row_seq, loaded_at AT TIME ZONE 'UTC' AS at FROM ledger_entries) l ON l.row_seq = c.row_seq
    JOIN month_sort_key k ON k.month_label = c.month
    WHERE k.month_no > 0 AND regexp_matches(c.month, '/[0-9]{4}$')
), grown AS (
    SELECT month, delay, count(*) AS n_lines, sum(amount) AS amount FROM lines GROUP BY month, delay
)
SELECT month, delay, n_lines, amount, sum(amount) OVER w AS cumulative,
       CASE WHEN sum(amount) OVER (PARTITION BY month) <> 0
            THEN 100.0 * CAST(sum(amount) OVER w AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY month) AS DOUBLE) END AS pct
FROM grown WINDOW w AS (PARTITION BY month ORDER BY delay)
