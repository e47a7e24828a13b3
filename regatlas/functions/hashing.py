"""Fingerprints for comparing sets of rows without collecting each set into one partition."""


def row_hash(*values: str, seed: int = 0) -> str:
    """Compute a 64-bit hash of the values. Unlike plain `xxhash64`, it is sensitive to the position of nulls."""
    return f"xxhash64({seed}, {', '.join(f'{value}, {value} IS NULL' for value in values)})"


def set_fingerprint(*values: str) -> str:
    """Aggregate distinct rows into a row count, `size`, and a 128-bit hash of the set.

    The aggregate is order-independent, so a set of any size is partially aggregated before the shuffle.
    Rows must be distinct, because duplicates cancel out under XOR. Include a position to compare lists.
    """
    high, low = (f"bit_xor({row_hash(*values, seed=seed)})" for seed in (1, 2))
    return f"named_struct('high', {high}, 'low', {low}, 'size', count(*))"
