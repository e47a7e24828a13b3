-- uses: field_records
SELECT f.* FROM field_records f SEMI JOIN address_rows a ON a.workbook_id = f.workbook_id AND a.block = f.sheet
