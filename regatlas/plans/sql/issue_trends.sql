-- uses: team_saves, all_issues
SELECT team, month_start, code, severity, count(*) AS n_issues, count(DISTINCT workbook_id) AS n_affected,
       n_workbooks, n_affected / n_workbooks AS affected_share
FROM (
    SELECT *, CAST(date_trunc('month', save_day) AS DATE) AS month_start,
           count(*) OVER (PARTITION BY team, month_start) AS n_workbooks
    FROM team_saves
)
JOIN all_issues USING (workbook_id)
GROUP BY team, month_start, code, severity, n_workbooks
