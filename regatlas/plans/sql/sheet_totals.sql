-- uses: group_registers
SELECT workbook_id, sheet, n_rows, last_row,
       count(reg) AS n_registers,
       CAST(coalesce(sum(n_fields), 0) AS BIGINT) AS n_fields,
       CAST(coalesce(sum(reg_width), 0) AS BIGINT) AS total_bits
FROM (SELECT workbook_id, sheet, count(DISTINCT row_idx) AS n_rows, max(row_idx) AS last_row FROM register_rows GROUP BY ALL)
LEFT JOIN group_registers USING (workbook_id, sheet)
GROUP BY ALL
