-- uses: component_headers
WITH readable AS (SELECT workbook_id FROM workbooks WHERE read_error IS NULL),
required AS (
    SELECT *, unnest(CASE sheet WHEN 'version' THEN ['VENDOR', 'LIBRARY', 'NAME', 'VERSION']
                                WHEN 'address_map' THEN ['BLOCK', 'OFFSET', 'RANGE']
                                ELSE ['ADDR', 'REG', 'FIELD', 'BIT', 'WIDTH', 'ATTRIBUTE', 'DEFAULT'] END) AS header
    FROM sheets
),
cells AS (
    SELECT workbook_id, row_idx, unnest(['BLOCK', 'OFFSET', 'RANGE']) AS header,
           unnest([block, block_offset, block_range]) AS cell
    FROM address_rows
)
SELECT workbook_id, 'missing_value' AS code, 'address_map' AS sheet, row_idx, header, 'warning' AS severity
FROM cells JOIN readable USING (workbook_id) WHERE cell IS NULL
UNION
SELECT workbook_id, 'missing_column', sheet, NULL, header, 'error'
FROM required JOIN readable USING (workbook_id) WHERE list_contains(headers, header) IS NOT TRUE
UNION
SELECT workbook_id, 'unreadable', NULL, NULL, NULL, 'error' FROM workbooks WHERE read_error IS NOT NULL
UNION
SELECT workbook_id, 'missing_vendor', NULL, NULL, NULL, 'error'
FROM readable LEFT JOIN component_headers USING (workbook_id) WHERE complete IS NOT TRUE
UNION
SELECT workbook_id, 'missing_blocks', NULL, NULL, NULL, 'error' FROM readable ANTI JOIN address_rows USING (workbook_id)
