-- uses: address_blocks, register_sheets, unmapped_blocks, unused_sheets
SELECT workbook_id,
       count(*) FILTER (kind = 'mapped') AS n_mapped,
       count(*) FILTER (kind = 'unmapped') AS n_unmapped,
       count(*) FILTER (kind = 'orphan') AS n_orphans
FROM (
    SELECT workbook_id, 'mapped' AS kind FROM address_blocks JOIN register_sheets USING (workbook_id, block)
    UNION ALL SELECT workbook_id, 'unmapped' FROM unmapped_blocks
    UNION ALL SELECT workbook_id, 'orphan' FROM unused_sheets
    UNION ALL SELECT workbook_id, 'listed' FROM sheets
)
GROUP BY workbook_id
