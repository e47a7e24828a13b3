-- uses: component_headers, normalize_registers
WITH latest AS (
    SELECT * FROM workbooks QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, workbook_id DESC) = 1
),
contents AS (
    SELECT workbook_id,
           list_sort(list(DISTINCT [sheet, reg, addr, field, bit_offset, width, upper(attribute), reset_value])) AS content
    FROM normalize_registers
    GROUP BY workbook_id
)
SELECT vendor, library, name, version, count(*) AS n_paths, min(path) AS first_path,
       count(DISTINCT coalesce(content, [])) AS n_contents, n_contents > 1 AS conflicting
FROM latest JOIN component_headers USING (workbook_id) LEFT JOIN contents USING (workbook_id)
WHERE complete
GROUP BY vendor, library, name, version
HAVING count(*) > 1
