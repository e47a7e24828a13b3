-- uses: all_issues, unmapped_blocks
SELECT workbook_id, path,
       count(*) FILTER (severity = 'error') = 0 AS accepted,
       count(*) FILTER (severity = 'error') AS n_errors,
       count(*) FILTER (severity = 'warning') AS n_warnings,
       coalesce(any_value(n), 0) AS n_unmapped,
       string_agg(DISTINCT code, ',' ORDER BY code) FILTER (severity = 'error') AS error_codes
FROM workbooks
LEFT JOIN all_issues USING (workbook_id)
LEFT JOIN (SELECT workbook_id, count(*) AS n FROM unmapped_blocks GROUP BY ALL) USING (workbook_id)
GROUP BY workbook_id, path
