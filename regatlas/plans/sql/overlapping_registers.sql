-- uses: register_spans
SELECT workbook_id, sheet, a.reg, CAST(a.low AS BIGINT) AS reg_offset, a.n_bytes,
       count(*) AS n_overlaps, arg_min(b.reg, b.reg_pos) AS first_other
FROM register_spans a JOIN register_spans b USING (workbook_id, sheet)
WHERE a.reg <> b.reg AND a.low < b.high AND b.low < a.high
GROUP BY ALL
