-- uses: forward_fill
WITH cells AS (
    SELECT DISTINCT workbook_id, sheet, row_idx,
           unnest(['addr', 'reg', 'field', 'bits', 'width', 'attribute', 'reset_value']) AS column_name,
           unnest([addr, reg, field, bits, width, attribute, reset_value]) AS cell
    FROM register_rows
),
traced AS (
    SELECT *, max(row_idx) FILTER (cell IS NOT NULL) OVER above AS source_row,
           last_value(cell IGNORE NULLS) OVER above AS inherited
    FROM cells
    WINDOW above AS (PARTITION BY workbook_id, sheet, column_name ORDER BY row_idx)
)
SELECT t.workbook_id, t.sheet, t.row_idx, column_name, inherited, source_row, own.reg, origin.reg AS source_reg
FROM traced t
JOIN forward_fill own USING (workbook_id, sheet, row_idx)
JOIN forward_fill origin ON origin.workbook_id = t.workbook_id AND origin.sheet = t.sheet AND origin.row_idx = source_row
WHERE cell IS NULL AND (own.addr IS DISTINCT FROM origin.addr OR own.reg IS DISTINCT FROM origin.reg)
