-- uses: grouped_rows, array_specs, normalize_registers
SELECT workbook_id, sheet, row_idx, reg, field,
       CASE WHEN kind IN ('unnamed', 'bad_range', 'no_range', 'reversed') THEN kind
            WHEN field IS NULL OR (field = '' AND kind = 'plain') THEN 'no_field'
            ELSE 'reserved' END AS reason
FROM grouped_rows
JOIN array_specs USING (workbook_id, sheet, first_row)
ANTI JOIN normalize_registers USING (workbook_id, sheet, row_idx)
