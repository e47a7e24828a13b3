-- uses: workbook_issues, row_issues
SELECT * FROM workbook_issues UNION ALL BY NAME SELECT * FROM row_issues
