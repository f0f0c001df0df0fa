-- uses: reprice_facts
WITH p AS (
    SELECT plate, max(age) AS max_age, sum(current_payment) AS total_payment,
           arg_min(entry_type, month) AS entry_type, arg_min(brand, month) AS brand, arg_min(model, month) AS model
    FROM reprice_facts GROUP BY plate
)
SELECT *, CASE WHEN max_age IS NULL THEN 'Não informado' WHEN max_age <= 2 THEN '0 a 2 anos'
               WHEN max_age <= 5 THEN '3 a 5 anos' WHEN max_age <= 8 THEN '6 a 8 anos'
               WHEN max_age <= 12 THEN '9 a 12 anos' ELSE '13+ anos' END AS age_bucket
FROM p
