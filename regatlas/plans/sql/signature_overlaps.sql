-- uses: sheet_signatures
WITH tokens AS (SELECT variant, len(signature) AS size, unnest(signature) AS token FROM sheet_signatures WHERE place = variant)
SELECT a.variant AS a, b.variant AS b, count(*) AS n_shared, a.size + b.size - count(*) AS n_either
FROM tokens a JOIN tokens b USING (token)
GROUP BY a.variant, b.variant, a.size, b.size
