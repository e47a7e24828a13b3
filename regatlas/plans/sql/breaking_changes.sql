-- uses: good_versions, revision_diff, component_headers
WITH blocks AS (
    SELECT workbook_id AS id, block, first(block_offset ORDER BY row_idx) AS block_offset
    FROM address_rows
    WHERE block IS NOT NULL
    GROUP BY ALL
),
moves AS (
    SELECT workbook_id, count(*) FILTER (b.id IS NULL OR a.block_offset IS DISTINCT FROM b.block_offset) AS n_moved
    FROM good_versions JOIN blocks a ON a.id = previous_id LEFT JOIN blocks b ON b.id = workbook_id AND b.block = a.block
    GROUP BY ALL
),
counted AS (
    SELECT v.workbook_id, v.previous_id, path, earlier.version AS old_version, later.version AS new_version,
           count(*) FILTER (change_kind = 'added') AS n_added,
           count(*) FILTER (change_kind = 'removed') AS n_removed,
           count(*) FILTER (change_kind = 'changed') AS n_changed,
           coalesce(n_moved, 0) AS n_moved_blocks
    FROM good_versions v
    JOIN component_headers earlier ON earlier.workbook_id = v.previous_id
    JOIN component_headers later ON later.workbook_id = v.workbook_id
    LEFT JOIN moves m ON m.workbook_id = v.workbook_id
    LEFT JOIN revision_diff d ON d.workbook_id = v.workbook_id
    GROUP BY ALL
)
SELECT *, CASE WHEN n_removed > 0 OR n_changed > 0 OR n_moved_blocks > 0 THEN 'breaking'
               WHEN n_added > 0 THEN 'extended' ELSE 'same' END AS verdict,
       verdict = 'breaking' AND old_version = new_version AS unannounced
FROM counted
