-- uses: component_headers
WITH RECURSIVE claims AS (
    SELECT DISTINCT path, vendor, library, name FROM workbooks JOIN component_headers USING (workbook_id)
),
reach AS (
    SELECT path AS origin, path FROM workbooks
    UNION
    SELECT origin, b.path FROM reach r JOIN claims a ON a.path = r.path JOIN claims b USING (vendor, library, name)
)
SELECT workbook_id, lineage_id, latest_id, n_workbooks, n_paths
FROM workbooks
JOIN (
    SELECT origin, first(workbook_id ORDER BY modified_at, workbook_id) AS lineage_id,
           last(workbook_id ORDER BY modified_at, workbook_id) AS latest_id,
           count(*) AS n_workbooks, count(DISTINCT path) AS n_paths
    FROM reach JOIN workbooks USING (path)
    GROUP BY origin
) ON origin = path
