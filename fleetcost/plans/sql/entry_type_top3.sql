-- uses: entry_type_spend
WITH r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY age_bucket ORDER BY payment DESC, entry_type) AS INTEGER) AS rank
    FROM entry_type_spend
), k AS (SELECT * FROM r WHERE rank <= 3)
SELECT age_bucket, rank, entry_type, payment,
       CASE WHEN sum(payment) OVER (PARTITION BY entry_type) <> 0
            THEN round_even(100.0 * CAST(payment AS DOUBLE) / CAST(sum(payment) OVER (PARTITION BY entry_type) AS DOUBLE) * 10, 0) / 10
       END AS pct
FROM k
