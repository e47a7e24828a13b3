-- uses: team_saves
SELECT team, save_day, count(*) AS n_workbooks, count(read_error) AS n_unreadable,
       count(*) FILTER (delay > 86400000000) AS n_late, greatest(max(delay), 0) // 1000000 AS max_delay_seconds
FROM (SELECT *, epoch_us(arrived_at) - epoch_us(modified_at) AS delay FROM team_saves)
GROUP BY team, save_day
