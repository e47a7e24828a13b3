"""SQL expressions for parsing and formatting numbers. Unparseable text yields null instead of raising an error."""

INT32_MAX = 2**31 - 1
INT64_MAX = 2**63 - 1

_HEX_DIGIT_PATTERN = "[0-9a-fA-F]"
# `conv` raises beyond 64 bits, so capture at most 16 digits after the leading zeros.
_HEX_WORD_PATTERN = f"0*({_HEX_DIGIT_PATTERN}{{1,16}})"


def int32(text: str) -> str:
    """Parse a signed 32-bit integer: an optional sign followed by digits, with no whitespace."""
    return rf"CASE WHEN {text} RLIKE r'^[+-]?[0-9]+\z' THEN try_cast({text} AS INT) END"


def address_number(text: str) -> str:
    """Parse a decimal or `0x` hex number below 2^63, ignoring underscores and surrounding spaces."""
    stripped = _strip_separators(text)
    hexadecimal = _extract_hex(stripped, rf"^0[xX]{_HEX_WORD_PATTERN}\z")
    return rf"coalesce({hexadecimal}, CASE WHEN {stripped} RLIKE r'^[0-9]+\z' THEN try_cast({stripped} AS BIGINT) END)"


def base_address(text: str) -> str:
    """Parse an array's base address: the first run of hex digits after a lowercase `0x`, if below 2^63."""
    return _extract_hex(
        text,
        f"(?s)^(?>.*?0x(?={_HEX_DIGIT_PATTERN})){_HEX_WORD_PATTERN}(?!{_HEX_DIGIT_PATTERN})",
    )


def reset_bits(text: str) -> str:
    """Parse an unsigned reset value such as `255`, `0xFF` or `8'hFF` into a BIGINT holding its 64-bit pattern."""
    stripped = _strip_separators(text)
    hexadecimal = rf"regexp_extract({stripped}, r'^(?:0[xX]|[0-9]*\x27[hH]){_HEX_WORD_PATTERN}\z')"
    decimal = rf"nullif(regexp_extract({stripped}, r'^0*([0-9]{{1,20}})\z'), '')"
    return f"""CAST(coalesce(
        conv({hexadecimal}, 16, -10),
        CASE WHEN lpad({decimal}, 20, '0') < '{2**64}' THEN conv({decimal}, 10, -10) END
    ) AS BIGINT)"""


def format_hex(number: str) -> str:
    """Format a BIGINT as unsigned, unpadded uppercase hex with a `0x` prefix."""
    return f"concat('0x', hex({number}))"


def bits_to_bytes_floor(bits: str) -> str:
    """Convert a bit count to bytes, rounding toward negative infinity."""
    return f"shiftright({bits}, 3)"


def bits_to_bytes_ceil(bits: str) -> str:
    """Convert a bit count to bytes, rounding up."""
    return bits_to_bytes_floor(f"{bits} + 7")


def _strip_separators(text: str) -> str:
    return f"trim(replace({text}, '_', ''))"


def _extract_hex(text: str, pattern: str) -> str:
    return f"try_cast(conv(regexp_extract({text}, r'{pattern}'), 16, 10) AS BIGINT)"
