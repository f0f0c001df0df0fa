-- uses: fund_rows
WITH slice AS (
    SELECT fund, tier, month, plate, brand_model FROM fund_rows
    UNION ALL SELECT fund, tier, 'Acumulado', plate, brand_model FROM fund_rows
),
tot AS (SELECT fund, tier, month, count(DISTINCT plate) AS n FROM slice GROUP BY fund, tier, month),
lab AS (SELECT fund, tier, month, brand_model, count(DISTINCT plate) AS n_plates FROM slice
        WHERE brand_model IS NOT NULL GROUP BY fund, tier, month, brand_model),
rk AS (SELECT *, row_number() OVER (PARTITION BY fund, tier, month ORDER BY n_plates DESC, brand_model) AS rank FROM lab)
SELECT rk.fund, rk.tier, rk.month, CAST(rk.rank AS INTEGER) AS rank, rk.brand_model, rk.n_plates,
       round_even(100.0 * rk.n_plates / tot.n * 10, 0) / 10 AS pct
FROM rk JOIN tot ON tot.fund = rk.fund AND tot.tier = rk.tier AND tot.month = rk.month
WHERE rk.rank <= 10
