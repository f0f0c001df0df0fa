-- uses: vehicle_profile, priced_base
SELECT (SELECT avg(max_age) FROM vehicle_profile WHERE max_age IS NOT NULL) AS mean_age,
       (SELECT count(*) FROM vehicle_profile WHERE max_age IS NOT NULL) AS plates_with_age,
       (SELECT count(DISTINCT plate) FROM priced_base WHERE age IS NOT NULL) AS plates_with_age_base
