-- uses: validate_workbooks
SELECT workbook_id, path, modified_at, arrived_at,
       row_number() OVER saves AS version_no,
       lag(workbook_id) OVER saves AS previous_id,
       lead(modified_at) OVER saves AS replaced_at
FROM workbooks JOIN validate_workbooks USING (workbook_id, path)
WHERE accepted
WINDOW saves AS (PARTITION BY path ORDER BY modified_at, workbook_id)
