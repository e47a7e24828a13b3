-- uses: register_widths, array_specs
SELECT workbook_id, sheet, first_row, n, base_name || '_' || n AS reg,
       CASE WHEN address BETWEEN 0 AND 9223372036854775807 THEN '0x' || to_hex(CAST(address AS BIGINT)) END AS addr,
       reg_width, stride
FROM (
    SELECT *, base_addr + CAST(n AS HUGEINT) * stride AS address
    FROM (SELECT *, unnest(range(n_start, n_end + 1)) AS n FROM array_specs WHERE kind = 'array')
    JOIN register_widths USING (workbook_id, sheet, first_row)
)
