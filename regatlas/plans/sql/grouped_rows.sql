-- uses: forward_fill
SELECT *,
       min(row_idx) OVER (PARTITION BY workbook_id, sheet, addr) AS first_row,
       CASE WHEN regexp_full_match(width, '[+-]?[0-9]+') THEN CAST(try_cast(width AS INTEGER) AS BIGINT) END AS valid_width
FROM forward_fill
