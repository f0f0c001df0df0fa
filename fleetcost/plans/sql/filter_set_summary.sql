-- uses: apply_filter_sets, priced_base
WITH a AS (
    SELECT s.filter_set, count(*) AS n_rows, count(DISTINCT b.plate) AS plates,
           sum(b.current_payment) AS current_total, sum(b.fee) AS simulated_total
    FROM apply_filter_sets s JOIN priced_base b ON b.month = s.month AND b.plate = s.plate
    GROUP BY s.filter_set
), t AS (
    SELECT sets.filter_set, coalesce(a.n_rows, 0) AS n_rows, coalesce(a.plates, 0) AS plates,
           CAST(coalesce(a.current_total, 0) AS DECIMAL(38,6)) AS current_total,
           CAST(coalesce(a.simulated_total, 0) AS DECIMAL(38,6)) AS simulated_total
    FROM (SELECT DISTINCT filter_set FROM report_filters) sets LEFT JOIN a ON a.filter_set = sets.filter_set
)
SELECT filter_set, n_rows, plates, current_total, simulated_total, simulated_total - current_total AS difference,
       CASE WHEN current_total = 0 THEN 0.0
            ELSE 100.0 * CAST(simulated_total - current_total AS DOUBLE) / CAST(current_total AS DOUBLE) END AS pct_change
FROM t
