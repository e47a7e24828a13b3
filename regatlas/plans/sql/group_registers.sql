-- uses: normalize_registers
SELECT workbook_id, sheet, reg,
       row_number() OVER (PARTITION BY workbook_id, sheet ORDER BY min(place)) AS reg_pos,
       first(addr ORDER BY place) AS addr,
       first(reg_width ORDER BY place) AS reg_width,
       count(*) AS n_fields,
       string_agg(field, ',' ORDER BY place) AS field_names
FROM (SELECT *, row_number() OVER (PARTITION BY workbook_id, sheet ORDER BY row_idx, n) AS place FROM normalize_registers)
GROUP BY workbook_id, sheet, reg
