-- uses: normalize_registers
WITH layouts AS (
    SELECT workbook_id, sheet,
           list([reg, addr, CAST(reg_width AS VARCHAR), field, bit_offset, width, upper(attribute), reset_value]
                ORDER BY row_idx, n) AS layout
    FROM normalize_registers
    GROUP BY ALL
),
copies AS (
    SELECT list({'id': workbook_id, 'sheet': sheet} ORDER BY workbook_id, sheet) AS members,
           count(DISTINCT workbook_id) AS n_workbooks, len(layout) AS n_fields
    FROM layouts
    GROUP BY layout
)
SELECT member.id AS workbook_id, member.sheet AS sheet, members[1].id AS first_workbook_id, members[1].sheet AS first_sheet,
       len(members) AS n_copies, n_workbooks, n_fields
FROM (SELECT *, unnest(members) AS member FROM copies WHERE len(members) > 1)
