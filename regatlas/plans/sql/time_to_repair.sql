-- uses: validate_workbooks
WITH saves AS (
    SELECT *, row_number() OVER life AS place, lag(accepted, 1, true) OVER life AS after_good
    FROM workbooks JOIN validate_workbooks USING (workbook_id, path)
    WINDOW life AS (PARTITION BY path ORDER BY modified_at, workbook_id)
)
SELECT b.workbook_id, b.path, b.modified_at AS broken_at, b.error_codes,
       coalesce(r.place, (SELECT count(*) + 1 FROM saves s WHERE s.path = b.path)) - b.place AS n_rejected,
       r.workbook_id AS repaired_by, (epoch_us(r.modified_at) - epoch_us(b.modified_at)) // 1000000 AS repair_seconds
FROM saves b LEFT JOIN saves r ON r.path = b.path AND r.place > b.place AND r.accepted
WHERE NOT b.accepted AND b.after_good
QUALIFY row_number() OVER (PARTITION BY b.workbook_id ORDER BY r.place) = 1
