-- uses: fund_rows
WITH first_tier AS (SELECT fund, min(tier_pos) AS tier_pos FROM fund_rows GROUP BY fund),
slice AS (SELECT r.* FROM fund_rows r JOIN first_tier f ON f.fund = r.fund AND f.tier_pos = r.tier_pos),
tot AS (SELECT fund, tier, count(DISTINCT plate) AS n FROM slice GROUP BY fund, tier),
lab AS (SELECT fund, tier, brand_model, count(DISTINCT plate) AS n_plates FROM slice
        WHERE brand_model IS NOT NULL GROUP BY fund, tier, brand_model),
rk AS (SELECT *, row_number() OVER (PARTITION BY fund, tier ORDER BY n_plates DESC, brand_model) AS rank FROM lab)
SELECT rk.fund, rk.tier, CAST(rk.rank AS INTEGER) AS rank, rk.brand_model, rk.n_plates,
       round_even(100.0 * rk.n_plates / tot.n * 10, 0) / 10 AS pct
FROM rk JOIN tot ON tot.fund = rk.fund AND tot.tier = rk.tier
WHERE rk.rank <= 10
