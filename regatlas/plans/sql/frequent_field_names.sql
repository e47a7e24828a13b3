-- uses: normalize_registers
SELECT field, count(*) AS n_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS n_total
FROM normalize_registers
GROUP BY field
QUALIFY n_estimate * 200 >= n_total
