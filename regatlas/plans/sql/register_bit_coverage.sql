-- uses: bit_ranges, register_widths
WITH claims AS (
    SELECT workbook_id, sheet, first_row, least(a, b) AS low, greatest(a, b) + 1 AS high FROM bit_ranges WHERE a IS NOT NULL
),
stretches AS (
    SELECT *, lead(edge) OVER (PARTITION BY workbook_id, sheet, first_row ORDER BY edge) - edge AS n_bits
    FROM (SELECT DISTINCT workbook_id, sheet, first_row, unnest([low, high]) AS edge FROM claims)
),
claimed AS (
    SELECT workbook_id, sheet, first_row, edge, n_bits, count(*) AS times
    FROM stretches JOIN claims USING (workbook_id, sheet, first_row)
    WHERE edge >= low AND edge < high
    GROUP BY ALL
)
SELECT workbook_id, sheet, first_row, lead_reg, reg_width,
       max(edge + n_bits) - 1 AS top_bit,
       CAST(sum(n_bits) AS BIGINT) AS covered_bits,
       CAST(sum(CASE WHEN times > 1 THEN n_bits ELSE 0 END) AS BIGINT) AS overlap_bits,
       top_bit + 1 - covered_bits AS gap_bits
FROM claimed JOIN register_widths USING (workbook_id, sheet, first_row)
GROUP BY workbook_id, sheet, first_row, lead_reg, reg_width
HAVING overlap_bits > 0 OR gap_bits > 0
