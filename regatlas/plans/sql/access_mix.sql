-- uses: build_field_catalog
SELECT CASE grouping(vendor, library) WHEN 0 THEN 'library' WHEN 1 THEN 'vendor' ELSE 'total' END AS grain, vendor, library,
       count(DISTINCT workbook_id) AS n_workbooks,
       count(DISTINCT (workbook_id, sheet, reg)) AS n_registers,
       count(*) AS n_fields,
       count(*) FILTER (access = 'read-only') AS n_read_only,
       count(*) FILTER (access = 'read-write') AS n_read_write,
       count(*) FILTER (access = 'write-only') AS n_write_only,
       count(*) FILTER (access = 'writeOnce') AS n_write_once,
       count(coalesce(write_effect, read_effect)) AS n_side_effects
FROM build_field_catalog
GROUP BY ROLLUP (vendor, library)
