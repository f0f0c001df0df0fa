-- uses: registry_sheet_columns
-- Cell texts under the resolved headers, per registry data row.
SELECT c.file_id, c.sheet_no, c.row_no,
       c.cells[s.plate_idx] AS plate_text,
       CASE WHEN s.value_idx IS NOT NULL THEN c.cells[s.value_idx] END AS value_text,
       CASE WHEN s.manuf_idx IS NOT NULL THEN c.cells[s.manuf_idx] END AS manuf_text,
       CASE WHEN s.model_idx IS NOT NULL THEN c.cells[s.model_idx] END AS model_text
FROM registry_cells c
JOIN registry_sheet_columns s ON c.file_id = s.file_id AND c.sheet_no = s.sheet_no
WHERE s.headers IS NOT NULL AND s.plate_idx IS NOT NULL
