-- uses: unused_sheets, normalize_registers
SELECT workbook_id, sheet, count(DISTINCT reg) AS n_registers, count(row_idx) AS n_fields
FROM unused_sheets LEFT JOIN normalize_registers USING (workbook_id, sheet)
GROUP BY ALL
