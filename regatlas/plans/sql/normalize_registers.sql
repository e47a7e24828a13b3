-- uses: grouped_rows, register_widths, array_specs, expand_arrays, bit_offsets
SELECT workbook_id, sheet, row_idx,
       CASE WHEN kind = 'array' THEN e.reg ELSE r.reg END AS reg,
       n,
       CASE WHEN kind = 'array' THEN e.addr ELSE r.addr END AS addr,
       w.reg_width, field, bit_offset, width, attribute, reset_value
FROM grouped_rows r
JOIN bit_offsets USING (workbook_id, sheet, row_idx)
JOIN register_widths w USING (workbook_id, sheet, first_row)
JOIN array_specs USING (workbook_id, sheet, first_row)
LEFT JOIN expand_arrays e USING (workbook_id, sheet, first_row)
WHERE (kind = 'array' OR (kind = 'plain' AND field <> '')) AND NOT regexp_full_match(field, '(rsvd|reserved)[0-9]*')
