-- uses: priced_base
SELECT * FROM priced_base WHERE year IS NOT NULL
