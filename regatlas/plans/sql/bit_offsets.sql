-- uses: forward_fill
SELECT workbook_id, sheet, row_idx, bits, nullif(regexp_extract(bits, '\[(?:\d+:)?(\d+)\]', 1), '') AS bit_offset
FROM forward_fill
