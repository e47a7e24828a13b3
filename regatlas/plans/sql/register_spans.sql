-- uses: group_registers
SELECT *, low + n_bytes AS high
FROM (SELECT *, $address(addr) AS low, (reg_width + 7) // 8 AS n_bytes FROM group_registers WHERE reg_width > 0)
WHERE low IS NOT NULL
