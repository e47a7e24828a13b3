"""DataFrame transformations from raw sheet rows to fields, registers, blocks and XML."""
