-- uses: register_widths, array_specs
SELECT CAST(row_number() OVER (ORDER BY n_expanded DESC, workbook_id, sheet, first_row) AS INTEGER) AS place, *
FROM (
    SELECT workbook_id, sheet, first_row, lead_reg, kind, n_end - n_start + 1 AS n_elements, n_elements * n_rows AS n_expanded
    FROM array_specs JOIN register_widths USING (workbook_id, sheet, first_row)
    WHERE contains(lead_reg, '{n}') AND n_start <= n_end
)
QUALIFY place <= 100
