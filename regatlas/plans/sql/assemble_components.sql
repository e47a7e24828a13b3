-- uses: attach_registers, component_headers
SELECT workbook_id, row_number() OVER (PARTITION BY workbook_id ORDER BY block_row) AS block_pos,
       vendor, library, name, version, name AS memory_map, block, block_offset, block_range, '32' AS block_width,
       count(reg) AS n_registers, CAST(sum(n_fields) AS BIGINT) AS n_fields,
       arg_min(reg, reg_pos) AS first_reg, arg_max(reg, reg_pos) AS last_reg
FROM attach_registers JOIN component_headers USING (workbook_id)
WHERE complete
GROUP BY workbook_id, block_row, vendor, library, name, version, block, block_offset, block_range
