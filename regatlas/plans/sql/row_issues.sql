-- uses: grouped_rows, array_specs, field_records
SELECT workbook_id, sheet, row_idx, 'bad_width' AS code, 'WIDTH' AS header, 'error' AS severity
FROM grouped_rows WHERE width IS NOT NULL AND valid_width IS NULL
UNION
SELECT workbook_id, sheet, row_idx, 'bad_range', 'REG', 'error'
FROM grouped_rows JOIN array_specs USING (workbook_id, sheet, first_row) WHERE kind = 'bad_range'
UNION
SELECT workbook_id, sheet, row_idx, 'unknown_attribute', 'ATTRIBUTE', 'error' FROM field_records WHERE access IS NULL
UNION
SELECT workbook_id, sheet, row_idx, 'missing_value', header, 'warning'
FROM (
    SELECT *, unnest(['ADDR', 'BIT', 'WIDTH', 'DEFAULT']) AS header, unnest([addr, bit_offset, width, reset_value]) AS cell
    FROM field_records
)
WHERE cell IS NULL
