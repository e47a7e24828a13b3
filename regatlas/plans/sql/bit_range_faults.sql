-- uses: bit_ranges
SELECT workbook_id, sheet, row_idx, field, bits, width, abs(a - b) + 1 AS range_width,
       CASE WHEN a IS NULL THEN 'malformed'
            WHEN a < b THEN 'reversed'
            WHEN valid_width <> range_width THEN 'width_mismatch' END AS fault
FROM bit_ranges
WHERE fault IS NOT NULL
