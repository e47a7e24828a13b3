-- uses: component_headers, unmapped_blocks
WITH RECURSIVE components AS (
    SELECT workbook_id, vendor, name
    FROM workbooks JOIN component_headers USING (workbook_id)
    WHERE complete
    QUALIFY row_number() OVER (PARTITION BY vendor, name ORDER BY modified_at DESC, workbook_id DESC) = 1
),
links AS (
    SELECT p.workbook_id AS parent, row_idx, c.workbook_id AS child, c.name, $address(block_offset) AS base
    FROM components p JOIN unmapped_blocks USING (workbook_id) JOIN components c ON c.vendor = p.vendor AND c.name = block
),
routes AS (
    SELECT [parent, child] AS stops, CAST(row_idx AS VARCHAR) AS route, name, base FROM links WHERE parent <> child
    UNION ALL
    SELECT list_append(stops, child), route || '/' || row_idx, l.name, r.base + l.base
    FROM routes r JOIN links l ON parent = stops[-1]
    WHERE NOT list_contains(stops, child)
)
SELECT stops[1] AS root_id, route, stops[-1] AS workbook_id, name, CAST(len(stops) - 1 AS INTEGER) AS depth,
       try_cast(base AS BIGINT) AS base_address
FROM routes
