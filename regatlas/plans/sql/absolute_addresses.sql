-- uses: attach_registers
SELECT *, '0x' || to_hex(address) AS address_hex
FROM (
    SELECT workbook_id, block_row, reg, block, CAST(base AS BIGINT) AS base_address, CAST(own AS BIGINT) AS reg_offset,
           try_cast(base + own AS BIGINT) AS address
    FROM (SELECT *, $address(block_offset) AS base, $address(addr) AS own FROM attach_registers WHERE reg_pos > 0)
)
