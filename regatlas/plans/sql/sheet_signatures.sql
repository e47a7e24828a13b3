-- uses: forward_fill
WITH signed AS (
    SELECT workbook_id, sheet, row_number() OVER (ORDER BY workbook_id, sheet) AS place,
           list_sort(list(DISTINCT [reg, field])) AS signature
    FROM forward_fill
    WHERE reg IS NOT NULL AND field IS NOT NULL
    GROUP BY workbook_id, sheet
)
SELECT * FROM signed JOIN (SELECT signature, min(place) AS variant FROM signed GROUP BY signature) USING (signature)
