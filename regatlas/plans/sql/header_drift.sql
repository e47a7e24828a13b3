-- uses: workbook_issues
WITH cells AS (
    SELECT workbook_id, sheet, unnest(headers) AS found_header, CAST(generate_subscripts(headers, 1) AS INTEGER) AS found_pos
    FROM sheets
),
nearest AS (
    SELECT i.workbook_id, i.sheet, header, found_header, found_pos
    FROM workbook_issues i
    LEFT JOIN cells c
      ON c.workbook_id = i.workbook_id AND c.sheet = i.sheet AND starts_with(upper(trim(found_header, ' ')), header)
    WHERE code = 'missing_column'
    QUALIFY row_number() OVER (PARTITION BY i.workbook_id, i.sheet, header
                               ORDER BY length(trim(found_header, ' ')), found_pos) = 1
)
SELECT *, count(*) OVER (PARTITION BY header, found_header) AS n_alike FROM nearest
