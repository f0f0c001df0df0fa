-- uses: ledger_facts, month_sort_key
WITH m AS (SELECT DISTINCT month FROM ledger_facts)
SELECT m.month, k.year, k.month_no,
       CAST(row_number() OVER (ORDER BY k.year, k.month_no, m.month) AS INTEGER) AS pos
FROM m JOIN month_sort_key k ON k.month_label = m.month
