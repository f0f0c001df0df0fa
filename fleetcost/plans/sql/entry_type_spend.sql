-- uses: reprice_facts
SELECT age_bucket, entry_type, sum(current_payment) AS payment
FROM reprice_facts WHERE age IS NOT NULL GROUP BY age_bucket, entry_type
