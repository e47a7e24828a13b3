-- uses: decode_access_codes
SELECT workbook_id, sheet, row_idx, 'bad_width' AS code, width AS cell_text
FROM register_rows
WHERE width IS NOT NULL AND (NOT regexp_full_match(width, '[+-]?[0-9]+') OR try_cast(width AS INTEGER) IS NULL)
UNION
SELECT workbook_id, sheet, row_idx, 'unknown_attribute', attribute
FROM register_rows JOIN decode_access_codes USING (attribute)
WHERE access IS NULL AND regexp_full_match(field, '(rsvd|reserved)[0-9]*') IS NOT TRUE
