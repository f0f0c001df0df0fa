-- uses: reprice_facts
WITH q AS (
    SELECT quantile_cont(CAST(current_payment AS DOUBLE), 0.25) AS q1,
           quantile_cont(CAST(current_payment AS DOUBLE), 0.75) AS q3
    FROM reprice_facts
), f AS (SELECT q1 - 1.5 * (q3 - q1) AS outlier_lower, q3 + 1.5 * (q3 - q1) AS outlier_upper FROM q)
SELECT r.month, r.plate, r.current_payment, f.outlier_lower, f.outlier_upper
FROM reprice_facts r, f
WHERE CAST(r.current_payment AS DOUBLE) < f.outlier_lower OR CAST(r.current_payment AS DOUBLE) > f.outlier_upper
