-- uses: good_versions, build_field_catalog
SELECT path, n_versions, latest_id, live_id,
       CASE WHEN live_id IS NULL THEN 'missing' WHEN live_id = latest_id THEN 'current' ELSE 'stale' END AS freshness,
       coalesce(n, 0) AS n_fields
FROM (
    SELECT path, count(*) AS n_versions, last(workbook_id ORDER BY modified_at, workbook_id) AS latest_id
    FROM workbooks
    GROUP BY path
)
LEFT JOIN (SELECT path, workbook_id AS live_id FROM good_versions WHERE replaced_at IS NULL) USING (path)
LEFT JOIN (SELECT path, count(*) AS n FROM build_field_catalog GROUP BY path) USING (path)
