-- uses: good_versions, group_registers
WITH linked AS (
    SELECT *, (lag(version_no) OVER life = version_no - 1 AND lag(addr) OVER life IS NOT DISTINCT FROM addr
               AND lag(reg_width) OVER life = reg_width AND lag(field_names) OVER life = field_names) IS TRUE AS stays
    FROM good_versions JOIN group_registers USING (workbook_id)
    WINDOW life AS (PARTITION BY path, sheet, reg ORDER BY version_no)
)
SELECT arg_min(workbook_id, version_no) AS workbook_id, sheet, reg, path, addr, reg_width, field_names,
       min(modified_at) AS valid_from, last(replaced_at ORDER BY version_no) AS valid_to, count(*) AS n_versions
FROM (SELECT *, count(*) FILTER (NOT stays) OVER (PARTITION BY path, sheet, reg ORDER BY version_no) AS run FROM linked)
GROUP BY sheet, reg, path, addr, reg_width, field_names, run
