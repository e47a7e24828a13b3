-- uses: address_blocks, normalize_registers
SELECT workbook_id, 'field' AS kind, sheet AS block, reg, field, count(*) AS n_uses, min(row_idx) AS first_row
FROM normalize_registers GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT workbook_id, 'register', sheet, reg, NULL, count(DISTINCT addr), min(row_idx)
FROM normalize_registers GROUP BY ALL HAVING count(DISTINCT addr) > 1
UNION ALL
SELECT workbook_id, 'block', block, NULL, NULL, count(*), min(block_row)
FROM address_blocks WHERE block IS NOT NULL GROUP BY ALL HAVING count(*) > 1
