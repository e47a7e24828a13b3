-- uses: address_blocks, group_registers
SELECT b.workbook_id, block_row, coalesce(reg_pos, 0) AS reg_pos, block, block_offset, block_range,
       reg, addr, reg_width, coalesce(n_fields, 0) AS n_fields
FROM address_blocks b LEFT JOIN group_registers r ON r.workbook_id = b.workbook_id AND r.sheet = b.block
