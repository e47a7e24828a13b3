-- uses: forward_fill
SELECT workbook_id, sheet, row_idx, addr, CAST($address(first_hex) AS BIGINT) AS base_addr
FROM (SELECT *, regexp_extract(addr, '0x[0-9a-fA-F]+') AS first_hex FROM forward_fill)
