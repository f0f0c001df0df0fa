-- uses: reprice_facts
WITH c AS (
    SELECT fund, month, tier, count(*) AS n_rows FROM reprice_facts
    WHERE fund IN ('FAP', 'DPA') GROUP BY fund, month, tier
)
SELECT fund, month, tier, n_rows,
       round_even(100.0 * n_rows / sum(n_rows) OVER (PARTITION BY fund, month) * 10, 0) / 10 AS pct
FROM c
