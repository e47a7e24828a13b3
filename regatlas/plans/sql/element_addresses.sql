-- uses: normalize_registers
SELECT workbook_id, sheet, row_idx, n, addr FROM normalize_registers
