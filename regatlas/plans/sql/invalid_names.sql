-- uses: normalize_registers
WITH uses AS (
    SELECT workbook_id, 'block' AS kind, block AS name FROM address_rows
    UNION SELECT workbook_id, 'register', reg FROM normalize_registers
    UNION SELECT workbook_id, 'field', field FROM normalize_registers
)
SELECT kind, name,
       CASE WHEN name = '' OR regexp_matches(name, '^[0-9]') THEN '_' ELSE '' END
           || regexp_replace(name, '[^A-Za-z0-9_]', '_', 'g') AS safe_name,
       count(*) AS n_workbooks, min(workbook_id) AS first_workbook_id
FROM uses
WHERE NOT regexp_full_match(name, '[A-Za-z_][A-Za-z0-9_]*')
GROUP BY kind, name
