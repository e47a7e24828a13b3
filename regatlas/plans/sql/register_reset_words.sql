-- uses: grouped_rows, field_records
WITH measured AS (
    SELECT workbook_id, sheet, f.reg, access, valid_width, try_cast(bit_offset AS INTEGER) AS low,
           $reset(f.reset_value) AS number, (valid_width > 0 AND low + valid_width <= 64) IS TRUE AS usable
    FROM field_records f JOIN grouped_rows USING (workbook_id, sheet, row_idx)
),
placed AS (
    SELECT *, CASE WHEN usable THEN ((CAST(1 AS HUGEINT) << valid_width) - 1) << low ELSE 0 END AS mask,
           CASE WHEN usable THEN (number % (CAST(1 AS HUGEINT) << valid_width)) << low ELSE 0 END AS word
    FROM measured
)
SELECT workbook_id, sheet, reg,
       CASE WHEN count(word) = count(*) THEN '0x' || to_hex(CAST(bit_or(word) AS UBIGINT)) END AS reset_word,
       '0x' || to_hex(CAST(bit_or(mask) AS UBIGINT)) AS field_mask,
       '0x' || to_hex(CAST(bit_or(CASE WHEN access <> 'read-only' THEN mask ELSE 0 END) AS UBIGINT)) AS write_mask,
       count(*) FILTER (NOT usable) AS n_skipped
FROM placed
GROUP BY workbook_id, sheet, reg
