-- uses: vehicle_profile
SELECT age_bucket, count(*) AS n_plates FROM vehicle_profile
WHERE EXISTS (SELECT 1 FROM vehicle_profile WHERE max_age IS NOT NULL)
GROUP BY age_bucket
