-- uses: register_widths
SELECT workbook_id, sheet, first_row,
       CASE WHEN lead_reg IS NULL THEN 'unnamed'
            WHEN low > 2147483647 OR high > 2147483647 THEN 'bad_range'
            WHEN NOT contains(lead_reg, '{n}') THEN 'plain'
            WHEN low IS NULL OR high IS NULL THEN 'no_range'
            WHEN low > high THEN 'reversed'
            WHEN high - low + 1 > 65536 THEN 'bad_range'
            ELSE 'array' END AS kind,
       coalesce(regexp_extract(lead_reg, '(.*?)\{n\}', 1), '') AS base_name,
       CASE WHEN low <= 2147483647 THEN CAST(low AS BIGINT) END AS n_start,
       CASE WHEN high <= 2147483647 THEN CAST(high AS BIGINT) END AS n_end,
       CAST($address(first_hex) AS BIGINT) AS base_addr
FROM (
    SELECT *,
           try_cast(regexp_extract(lead_reg, 'n[[:space:]]*=[[:space:]]*(\d+)', 1) AS DOUBLE) AS low,
           try_cast(regexp_extract(lead_reg, '~[[:space:]]*(\d+)', 1) AS DOUBLE) AS high,
           regexp_extract(addr, '0x[0-9a-fA-F]+') AS first_hex
    FROM register_widths
)
