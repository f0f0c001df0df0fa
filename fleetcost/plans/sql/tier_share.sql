-- uses: tier_totals
SELECT tier, n_rows, 100.0 * n_rows / sum(n_rows) OVER () AS pct
FROM tier_totals WHERE tier <> 'Sem Valor Definido'
