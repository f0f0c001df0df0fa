-- uses: fund_rows, month_sort_key
WITH t AS (SELECT DISTINCT fund, tier, tier_pos FROM fund_rows),
m AS (SELECT DISTINCT fund, month FROM fund_rows)
SELECT fund, 'tier' AS kind, CAST(row_number() OVER (PARTITION BY fund ORDER BY tier_pos, tier) AS INTEGER) AS pos,
       tier AS value
FROM t
UNION ALL
SELECT m.fund, 'month', CAST(row_number() OVER (PARTITION BY m.fund ORDER BY k.year, k.month_no, m.month) + 1 AS INTEGER),
       m.month
FROM m JOIN month_sort_key k ON k.month_label = m.month
UNION ALL
SELECT DISTINCT fund, 'month', 1, 'Acumulado' FROM fund_rows
