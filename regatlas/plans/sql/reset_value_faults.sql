-- uses: grouped_rows, normalize_registers
SELECT workbook_id, sheet, row_idx, field, width, reset_value,
       CASE WHEN number IS NULL THEN 'not_a_number'
            WHEN number >= (CASE WHEN valid_width BETWEEN 1 AND 64 THEN CAST(1 AS HUGEINT) << valid_width END)
            THEN 'too_large' END AS fault,
       CAST(length(bin(CAST(number AS UBIGINT))) AS INTEGER) AS needed_bits
FROM (
    SELECT *, $reset(reset_value) AS number
    FROM grouped_rows SEMI JOIN normalize_registers USING (workbook_id, sheet, row_idx)
    WHERE reset_value IS NOT NULL
)
WHERE fault IS NOT NULL
