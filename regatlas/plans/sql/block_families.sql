-- uses: sheet_signatures, signature_overlaps
WITH RECURSIVE reach AS (
    SELECT variant, variant AS other FROM sheet_signatures
    UNION
    SELECT variant, b FROM reach JOIN signature_overlaps ON a = other WHERE n_shared * 10 >= n_either * 8
)
SELECT s.workbook_id, s.sheet, f.workbook_id AS family_workbook_id, f.sheet AS family_sheet,
       count(*) OVER (PARTITION BY founder) AS n_sheets, count(DISTINCT s.variant) OVER (PARTITION BY founder) AS n_variants
FROM sheet_signatures s
JOIN (SELECT variant, min(other) AS founder FROM reach GROUP BY variant) USING (variant)
JOIN sheet_signatures f ON f.place = founder
