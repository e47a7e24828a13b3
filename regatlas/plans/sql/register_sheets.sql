SELECT DISTINCT workbook_id, sheet, sheet AS block FROM sheets WHERE sheet NOT IN ('version', 'address_map')
