"""Models trained on the workbook collection for access code prediction, clustering and outlier ranking."""
