-- uses: registry_rows
-- Each file's own largest values, the lookup up to the month before and up to its month, compared field by field.
WITH own AS (
    SELECT r.file_id, r.plate, strftime(f.modified_at AT TIME ZONE 'UTC', '%Y-%m') AS refresh,
           max(equip_value) FILTER (real_plate AND equip_value > 0) AS v,
           max(r.manuf_year) FILTER (real_plate) AS m, max(r.model_year) FILTER (real_plate) AS y
    FROM registry_rows r JOIN source_files f ON f.file_id = r.file_id GROUP BY ALL
), steps AS (
    SELECT o.*, (SELECT max(v) FROM own b WHERE b.plate = o.plate AND b.refresh < o.refresh) AS v0,
           (SELECT max(v) FROM own b WHERE b.plate = o.plate AND b.refresh <= o.refresh) AS v1,
           (SELECT max(m) FROM own b WHERE b.plate = o.plate AND b.refresh < o.refresh) AS m0,
           (SELECT max(m) FROM own b WHERE b.plate = o.plate AND b.refresh <= o.refresh) AS m1,
           (SELECT max(y) FROM own b WHERE b.plate = o.plate AND b.refresh < o.refresh) AS y0,
           (SELECT max(y) FROM own b WHERE b.plate = o.plate AND b.refresh <= o.refresh) AS y1
    FROM own o
), marked AS (
    SELECT *, v1 IS DISTINCT FROM v0 AND v IS NOT DISTINCT FROM v1 AS cv, m1 IS DISTINCT FROM m0 AND m IS NOT DISTINCT FROM m1 AS cm,
           y1 IS DISTINCT FROM y0 AND y IS NOT DISTINCT FROM y1 AS cy
    FROM steps
)
SELECT refresh, file_id, plate, CASE WHEN cv THEN v0 END AS old_equip_value, CASE WHEN cv THEN v1 END AS new_equip_value,
       CASE WHEN cm THEN m0 END AS old_manuf_year, CASE WHEN cm THEN m1 END AS new_manuf_year,
       CASE WHEN cy THEN y0 END AS old_model_year, CASE WHEN cy THEN y1 END AS new_model_year
FROM marked WHERE cv OR cm OR cy
