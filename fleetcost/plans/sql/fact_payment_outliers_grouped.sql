-- uses: reprice_facts
WITH q AS (
    SELECT month, tier, count(*) AS n,
           quantile_cont(CAST(current_payment AS DOUBLE), 0.25) AS q1,
           quantile_cont(CAST(current_payment AS DOUBLE), 0.75) AS q3
    FROM reprice_facts GROUP BY month, tier
), f AS (
    SELECT month, tier, q1 - 1.5 * (q3 - q1) AS outlier_lower, q3 + 1.5 * (q3 - q1) AS outlier_upper
    FROM q WHERE n >= 4
)
SELECT r.month, r.tier, r.plate, r.current_payment, f.outlier_lower, f.outlier_upper
FROM reprice_facts r JOIN f ON f.month = r.month AND f.tier = r.tier
WHERE CAST(r.current_payment AS DOUBLE) < f.outlier_lower OR CAST(r.current_payment AS DOUBLE) > f.outlier_upper
