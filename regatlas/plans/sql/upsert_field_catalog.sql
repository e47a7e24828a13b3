-- uses: good_versions, mapped_fields
WITH live AS (
    SELECT path, arg_max(workbook_id, version_no) AS workbook_id,
           arg_max(workbook_id, version_no) FILTER (epoch_us(arrived_at) < epoch_us(TIMESTAMP '2025-07-01')) AS previous_id
    FROM good_versions
    GROUP BY path
),
sizes AS (SELECT workbook_id AS id, count(*) AS n FROM mapped_fields GROUP BY ALL)
SELECT path, workbook_id, previous_id,
       CASE WHEN previous_id IS NULL THEN 'inserted' WHEN previous_id = workbook_id THEN 'kept' ELSE 'replaced' END AS action,
       coalesce(earlier.n, 0) AS n_before, coalesce(later.n, 0) AS n_after
FROM live LEFT JOIN sizes earlier ON earlier.id = previous_id LEFT JOIN sizes later ON later.id = workbook_id
