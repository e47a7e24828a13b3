-- uses: attach_registers
SELECT workbook_id, block_row, reg, block, addr, reg_width,
       (reg_width > 0 AND low + n_bytes > room) IS TRUE AS outside_block,
       reg_width NOT IN (8, 16, 32, 64) AS odd_size,
       (low % (CASE WHEN NOT odd_size THEN n_bytes END) <> 0) IS TRUE AS misaligned
FROM (
    SELECT *, $address(addr) AS low, $address(block_range) AS room, (reg_width + 7) // 8 AS n_bytes
    FROM attach_registers
    WHERE reg_pos > 0
)
WHERE outside_block OR odd_size OR misaligned
