-- uses: forward_fill
SELECT workbook_id, sheet, row_idx, addr, reg,
       first_value(reg) OVER (PARTITION BY workbook_id, sheet, addr ORDER BY row_idx) AS lead_reg
FROM forward_fill
