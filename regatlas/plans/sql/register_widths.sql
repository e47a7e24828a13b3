-- uses: grouped_rows
SELECT workbook_id, sheet, first_row, addr,
       first(reg ORDER BY row_idx) AS lead_reg,
       count(*) AS n_rows,
       CAST(coalesce(sum(valid_width), 0) AS BIGINT) AS reg_width,
       CAST(floor(reg_width / 8) AS BIGINT) AS stride
FROM grouped_rows
GROUP BY workbook_id, sheet, first_row, addr
