SELECT workbook_id, sheet, row_idx,
       last_value(addr IGNORE NULLS) OVER above AS addr,
       last_value(reg IGNORE NULLS) OVER above AS reg,
       last_value(field IGNORE NULLS) OVER above AS field,
       last_value(bits IGNORE NULLS) OVER above AS bits,
       last_value(width IGNORE NULLS) OVER above AS width,
       last_value(attribute IGNORE NULLS) OVER above AS attribute,
       last_value(reset_value IGNORE NULLS) OVER above AS reset_value
FROM (SELECT DISTINCT * EXCLUDE (description) FROM register_rows)
WINDOW above AS (PARTITION BY workbook_id, sheet ORDER BY row_idx)
