-- uses: address_blocks
WITH spans AS (
    SELECT *, $address(block_offset) AS low, $address(block_offset) + $address(block_range) AS high FROM address_blocks
)
SELECT a.workbook_id, a.block_row AS row_a, b.block_row AS row_b, a.block AS block_a, b.block AS block_b,
       CAST(greatest(a.low, b.low) AS BIGINT) AS overlap_start,
       CAST(least(a.high, b.high) - greatest(a.low, b.low) AS BIGINT) AS overlap_bytes
FROM spans a JOIN spans b ON a.workbook_id = b.workbook_id AND a.block_row < b.block_row
WHERE a.low < a.high AND b.low < b.high AND a.low < b.high AND b.low < a.high
