-- uses: good_versions, normalize_registers
WITH fields AS (
    SELECT workbook_id AS id, sheet, reg, field, addr, bit_offset, width, upper(attribute) AS attribute, reset_value
    FROM normalize_registers
    QUALIFY row_number() OVER (PARTITION BY workbook_id, sheet, reg, field ORDER BY row_idx) = 1
),
pairs AS (SELECT workbook_id, previous_id FROM good_versions WHERE previous_id IS NOT NULL)
SELECT workbook_id, sheet, reg, field, previous_id,
       CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       CASE WHEN change_kind = 'changed' THEN concat_ws(',',
           CASE WHEN a.addr IS DISTINCT FROM b.addr THEN 'addr' END,
           CASE WHEN a.bit_offset IS DISTINCT FROM b.bit_offset THEN 'bit_offset' END,
           CASE WHEN a.width IS DISTINCT FROM b.width THEN 'width' END,
           CASE WHEN a.attribute IS DISTINCT FROM b.attribute THEN 'attribute' END,
           CASE WHEN a.reset_value IS DISTINCT FROM b.reset_value THEN 'reset_value' END) END AS changed_columns,
       a.addr AS old_addr, b.addr AS new_addr
FROM (SELECT * FROM pairs JOIN fields ON id = previous_id) a
FULL JOIN (SELECT * FROM pairs JOIN fields ON id = workbook_id) b USING (workbook_id, previous_id, sheet, reg, field)
WHERE changed_columns IS DISTINCT FROM ''
