-- uses: grouped_rows, array_specs
SELECT workbook_id, sheet, row_idx, kind, reg, field
FROM grouped_rows JOIN array_specs USING (workbook_id, sheet, first_row)
WHERE (kind = 'array' AND field IS NOT NULL) OR (kind = 'plain' AND field <> '')
