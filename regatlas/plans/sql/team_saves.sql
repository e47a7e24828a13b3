SELECT *, CASE WHEN contains(path, '/') THEN split_part(path, '/', 1) ELSE '' END AS team,
       CAST(make_timestamp(epoch_us(modified_at)) AS DATE) AS save_day
FROM workbooks
