SELECT workbook_id, vendor, library, name, version,
       vendor || library || name || version IS NOT NULL AS complete,
       count(*) OVER (PARTITION BY workbook_id) - 1 AS n_ignored
FROM (SELECT DISTINCT * FROM vendor_rows)
QUALIFY row_idx = min(row_idx) OVER (PARTITION BY workbook_id)
