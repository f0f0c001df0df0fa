-- uses: registry_discovery, registry_sheet_columns
WITH sheet AS (
    SELECT s.file_id, s.sheet_no, d.path,
           CASE WHEN s.headers IS NULL THEN 'unreadable'
                WHEN s.plate_idx IS NULL THEN 'no_plate'
                WHEN s.value_idx IS NULL AND s.manuf_idx IS NULL AND s.model_idx IS NULL THEN 'no_data'
                ELSE 'used' END AS status
    FROM registry_sheet_columns s JOIN registry_discovery d ON s.file_id = d.file_id
), counted AS (
    SELECT sheet.*, CAST(CASE WHEN status = 'used'
        THEN (SELECT count(*) FROM registry_cells c WHERE c.file_id = sheet.file_id AND c.sheet_no = sheet.sheet_no)
        ELSE 0 END AS BIGINT) AS n_rows
    FROM sheet
)
SELECT file_id, sheet_no, path, status, n_rows FROM counted
UNION ALL
SELECT d.file_id, CAST(NULL AS INTEGER), d.path,
       CASE WHEN count(c.sheet_no) = 0 THEN 'unreadable' ELSE 'read' END,
       CAST(coalesce(sum(c.n_rows), 0) AS BIGINT)
FROM registry_discovery d LEFT JOIN counted c ON c.file_id = d.file_id
GROUP BY d.file_id, d.path
