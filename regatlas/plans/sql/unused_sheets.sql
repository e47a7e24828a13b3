-- uses: register_sheets
SELECT workbook_id, sheet FROM register_sheets ANTI JOIN address_rows USING (workbook_id, block)
