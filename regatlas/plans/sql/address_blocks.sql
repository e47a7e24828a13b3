SELECT DISTINCT workbook_id, row_idx AS block_row, block, block_offset, block_range, '32' AS block_width FROM address_rows
