-- uses: good_versions, component_headers, mapped_fields
SELECT workbook_id, sheet, reg, field_pos, path, vendor, library, name, version,
       addr, reg_width, field, bit_offset, width, access, write_effect, read_effect, reset_value
FROM good_versions JOIN component_headers USING (workbook_id) JOIN mapped_fields USING (workbook_id)
WHERE replaced_at IS NULL
