-- uses: validate_workbooks, assemble_components
WITH named AS (
    SELECT *, regexp_replace(string_split(path, '/')[-1], '\.[^.]*$', '') || '.xml' AS xml_name
    FROM workbooks JOIN validate_workbooks USING (workbook_id, path)
),
sizes AS (
    SELECT workbook_id, true AS accepted, count(*) AS n_blocks,
           CAST(sum(n_registers) AS BIGINT) AS n_registers, CAST(sum(n_fields) AS BIGINT) AS n_fields
    FROM assemble_components
    GROUP BY workbook_id
)
SELECT workbook_id, xml_name,
       CASE WHEN NOT accepted THEN 'rejected'
            WHEN row_number() OVER rivals = 1 THEN 'written'
            WHEN first_value(path) OVER rivals = path THEN 'superseded'
            ELSE 'duplicate_name' END AS status,
       n_blocks, n_registers, n_fields
FROM named LEFT JOIN sizes USING (workbook_id, accepted)
WINDOW rivals AS (PARTITION BY xml_name, accepted ORDER BY modified_at DESC, workbook_id DESC)
