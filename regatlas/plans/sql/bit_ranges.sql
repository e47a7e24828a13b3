-- uses: grouped_rows
SELECT * EXCLUDE (ends), try_cast(ends.a AS BIGINT) AS a, try_cast(coalesce(nullif(ends.b, ''), ends.a) AS BIGINT) AS b
FROM (
    SELECT *, regexp_extract(trim(bits, ' '), '^\[(\d{1,9})(?::(\d{1,9}))?\]$', ['a', 'b']) AS ends
    FROM grouped_rows
    WHERE bits IS NOT NULL
)
