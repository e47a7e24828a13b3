-- uses: normalize_registers
SELECT workbook_id, sheet, row_idx, n, reg FROM normalize_registers
