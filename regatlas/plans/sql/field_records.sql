-- uses: normalize_registers, decode_access_codes
SELECT workbook_id, sheet, reg,
       row_number() OVER (PARTITION BY workbook_id, sheet, reg ORDER BY row_idx) AS field_pos,
       row_idx, addr, reg_width, field, bit_offset, width, access, write_effect, read_effect, reset_value
FROM normalize_registers LEFT JOIN decode_access_codes USING (attribute)
