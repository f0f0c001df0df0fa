-- uses: fund_composition
SELECT fund, month, tier,
       CAST(n_rows AS VARCHAR) || ' veíc.' AS count_label,
       printf('%.1f%%', pct) AS pct_label,
       printf('%.1f%%', pct) || ' | ' || CAST(n_rows AS VARCHAR) || ' veíc.' AS bar_label
FROM fund_composition
