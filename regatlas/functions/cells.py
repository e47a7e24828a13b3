"""SQL expressions for parsing register sheet cells: array declarations, bit ranges and reserved field names."""

from regatlas.functions.numbers import INT32_MAX, INT64_MAX, format_hex

# Cell syntax of the sheet format, e.g. `lane{n}, n=0~3`, `[7:4]` and `rsvd0`.
INDEX_PLACEHOLDER = "{n}"
START_PATTERN = r"n\s*=\s*(\d+)"
END_PATTERN = r"~\s*(\d+)"
BIT_OFFSET_PATTERN = r"\[(?:\d+:)?(\d+)\]"
RESERVED_PATTERN = r"^(rsvd|reserved)\d*\z"

# A declaration with more elements is assumed to be a typo and is reported as an error.
MAX_ARRAY_ELEMENTS = 65536


def is_array_declaration(reg: str) -> str:
    """Check whether a register name contains the index placeholder."""
    return f"contains({reg}, '{INDEX_PLACEHOLDER}')"


def start_bound(reg: str) -> str:
    """Parse the start index from a register name. Values that overflow are clamped to the maximum BIGINT."""
    return _parse_bound(reg, "=", START_PATTERN)


def parse_end_index(reg: str) -> str:
    """Parse the inclusive end index from a register name. Values that overflow are clamped to the maximum BIGINT."""
    return _parse_bound(reg, "~", END_PATTERN)


def classify_declaration(reg: str, start: str, end: str) -> str:
    """Classify a register name as valid (`plain`, `array`) or not (`unnamed`, `bad_range`, `no_range`, `reversed`)."""
    return f"""CASE
        WHEN {reg} IS NULL THEN 'unnamed'
        WHEN greatest({start}, {end}) > {INT32_MAX} THEN 'bad_range'
        WHEN NOT {is_array_declaration(reg)} THEN 'plain'
        WHEN {start} IS NULL OR {end} IS NULL THEN 'no_range'
        WHEN {start} > {end} THEN 'reversed'
        WHEN {end} - {start} >= {MAX_ARRAY_ELEMENTS} THEN 'bad_range'
        ELSE 'array'
    END"""


def base_name(reg: str) -> str:
    """Extract the text before the index placeholder on the same line; empty if there is no placeholder."""
    return f"if({is_array_declaration(reg)}, substring_index(substring_index({reg}, '{INDEX_PLACEHOLDER}', 1), chr(10), -1), '')"


def element_name(base: str, index: str) -> str:
    """Build the name of the array element at `index`."""
    return f"concat({base}, '_', CAST({index} AS STRING))"


def element_address(base: str, index: str, stride: str) -> str:
    """Compute the hex address of the array element at `index`; null if it is negative or needs more than 63 bits."""
    address = f"try_add({base}, try_multiply({index}, {stride}))"
    return f"CASE WHEN {address} >= 0 THEN {format_hex(address)} END"


def bit_offset(bits: str) -> str:
    """Extract the last number of `[msb:lsb]` or `[bit]` as a raw string."""
    return f"nullif(regexp_extract({bits}, r'{BIT_OFFSET_PATTERN}'), '')"


def parse_bit_range(bits: str) -> tuple[str, str]:
    """Parse the left and right bounds of a cell that is exactly `[a:b]` or `[a]`; null for other text."""
    is_well_formed = rf"{bits} RLIKE r'^ *\[[0-9]{{1,9}}(:[0-9]{{1,9}})?\] *\z'"
    bounds = f"btrim({bits}, ' []')"
    left, right = (
        f"CAST(substring_index({bounds}, ':', {side}) AS BIGINT)" for side in (1, -1)
    )
    return (
        f"CASE WHEN {is_well_formed} THEN {left} END",
        f"CASE WHEN {is_well_formed} THEN {right} END",
    )


def is_reserved(field: str) -> str:
    """Check whether a field is reserved padding. Sensitive to case and whitespace, so `RSVD` is a regular field."""
    return f"({field} RLIKE r'{RESERVED_PATTERN}')"


def _parse_bound(reg: str, delimiter: str, pattern: str) -> str:
    # Most names lack the delimiter, and `contains` is far cheaper than evaluating the regex.
    return f"""CASE WHEN contains({reg}, '{delimiter}') AND {reg} RLIKE r'{pattern}'
        THEN coalesce(try_cast(regexp_extract({reg}, r'{pattern}') AS BIGINT), {INT64_MAX}) END"""
