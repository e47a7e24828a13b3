WITH paused AS (
    SELECT *, row_number() OVER life AS place, epoch_us(modified_at) - epoch_us(lag(modified_at) OVER life) AS pause
    FROM workbooks
    WINDOW life AS (PARTITION BY path ORDER BY modified_at, workbook_id)
)
SELECT path, min(modified_at) AS first_saved_at, max(modified_at) AS last_saved_at, count(*) AS n_saves,
       arg_max(workbook_id, place) AS last_workbook_id
FROM (SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY path ORDER BY place) AS session_no FROM paused)
GROUP BY path, session_no
