-- uses: forward_fill, decode_access_codes
SELECT workbook_id, sheet, row_idx, attribute, write_effect
FROM forward_fill LEFT JOIN decode_access_codes USING (attribute)
