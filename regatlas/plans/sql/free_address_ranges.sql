-- uses: address_blocks, register_spans
WITH blocks AS (SELECT workbook_id, block_row, block, $address(block_range) AS room FROM address_blocks),
starts AS (
    SELECT *, 0 AS gap_start FROM blocks
    UNION
    SELECT b.*, high FROM blocks b JOIN register_spans r ON r.workbook_id = b.workbook_id AND r.sheet = b.block
)
SELECT s.workbook_id, block_row, CAST(s.gap_start AS BIGINT) AS gap_start, block,
       CAST(least(min(low), room) - s.gap_start AS BIGINT) AS gap_bytes
FROM starts s LEFT JOIN register_spans r ON r.workbook_id = s.workbook_id AND r.sheet = s.block AND high > s.gap_start
WHERE s.gap_start < room
GROUP BY s.workbook_id, block_row, s.gap_start, block, room
HAVING (min(low) <= s.gap_start) IS NOT TRUE
