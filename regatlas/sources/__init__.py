"""Data sources: spreadsheet files, workbook store tables and exported documents."""
