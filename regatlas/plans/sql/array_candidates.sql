-- uses: register_spans, normalize_registers
WITH layouts AS (
    SELECT workbook_id, sheet, reg, list([field, bit_offset, width, attribute, reset_value] ORDER BY row_idx) AS layout
    FROM normalize_registers
    GROUP BY ALL
    HAVING count(n) = 0
),
numbered AS (
    SELECT *, reg[:length(reg) - length(digits)] AS stem, try_cast(digits AS BIGINT) AS idx
    FROM (SELECT *, regexp_extract(reg, '[0-9]+$') AS digits FROM register_spans JOIN layouts USING (workbook_id, sheet, reg))
    WHERE reg_width % 8 = 0 AND regexp_full_match(digits, '0|[1-9][0-9]{0,8}')
),
linked AS (
    SELECT *, (lag(idx) OVER series = idx - 1 AND lag(high) OVER series = low AND lag(reg_width) OVER series = reg_width
               AND lag(layout) OVER series IS NOT DISTINCT FROM layout) IS TRUE AS follows
    FROM numbered
    WINDOW series AS (PARTITION BY workbook_id, sheet, stem ORDER BY idx)
)
SELECT workbook_id, sheet, stem, min(idx) AS n_start, max(idx) AS n_end, arg_min(addr, idx) AS first_addr, reg_width
FROM (SELECT *, count(*) FILTER (NOT follows) OVER (PARTITION BY workbook_id, sheet, stem ORDER BY idx) AS run FROM linked)
GROUP BY workbook_id, sheet, stem, reg_width, run
HAVING count(*) > 1
