-- uses: address_blocks, register_sheets
SELECT workbook_id, block_row AS row_idx, block, block_offset, block_range
FROM address_blocks ANTI JOIN register_sheets USING (workbook_id, block)
