-- uses: sheet_signatures, signature_overlaps
SELECT x.workbook_id AS workbook_a, x.sheet AS sheet_a, y.workbook_id AS workbook_b, y.sheet AS sheet_b,
       n_shared, n_shared / n_either AS jaccard
FROM signature_overlaps JOIN sheet_signatures x ON x.place = a JOIN sheet_signatures y ON y.place = b
WHERE a < b AND n_shared * 10 >= n_either * 7
