-- uses: field_records
WITH votes AS (
    SELECT DISTINCT workbook_id, sheet, row_idx, field, access, lower(field) AS name FROM field_records WHERE access IS NOT NULL
),
tallies AS (
    SELECT name, access AS usual_access, count(*) AS n, CAST(sum(count(*)) OVER (PARTITION BY name) AS BIGINT) AS n_votes
    FROM votes
    GROUP BY name, access
)
SELECT workbook_id, sheet, row_idx, field, access, usual_access, n_votes, n / n_votes AS usual_share
FROM votes JOIN tallies USING (name)
WHERE n_votes >= 20 AND n * 10 >= n_votes * 9 AND access <> usual_access
