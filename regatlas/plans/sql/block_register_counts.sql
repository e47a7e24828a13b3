-- uses: attach_registers, register_sheets
SELECT workbook_id, block_row AS row_idx, block, count(reg) AS n_registers
FROM attach_registers JOIN register_sheets USING (workbook_id, block)
GROUP BY ALL
