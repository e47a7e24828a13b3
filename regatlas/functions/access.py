"""SQL expressions for validating and decoding field access codes."""

BEHAVIOUR_COLUMNS = ("access", "write_effect", "read_effect")

# Maps each access code to its IP-XACT access, modifiedWriteValue and readAction values.
ACCESS_CODES = {
    "RO": ("read-only", None, None),
    "RW": ("read-write", None, None),
    "RC": ("read-write", None, "clear"),
    "RS": ("read-write", None, "set"),
    "WRC": ("read-write", "oneToClear", "clear"),
    "WRS": ("read-write", "oneToSet", "set"),
    "WSRC": ("read-write", "oneToSet", "clear"),
    "WCRS": ("read-write", "oneToClear", "set"),
    "W1C": ("read-write", "oneToClear", None),
    "W1S": ("read-write", "oneToSet", None),
    "W1T": ("read-write", "oneToToggle", None),
    "W0C": ("read-write", "zeroToClear", None),
    "W0S": ("read-write", "zeroToSet", None),
    "W0T": ("read-write", "zeroToToggle", None),
    "W1SRC": ("read-write", "oneToSet", "clear"),
    "W1CRS": ("read-write", "oneToClear", "set"),
    "W0SRC": ("read-write", "zeroToSet", "clear"),
    "W0CRS": ("read-write", "zeroToClear", "set"),
    "WO": ("write-only", None, None),
    "WC": ("write-only", "clear", None),
    "WS": ("write-only", "set", None),
    "WOC": ("write-only", "clear", None),
    "WOS": ("write-only", "set", None),
    "W1": ("writeOnce", None, None),
    "WO1": ("writeOnce", None, None),
}


def is_known_code(attribute: str) -> str:
    """Check whether a cell is a known access code. Ignores case but not whitespace; false for null."""
    codes = ", ".join(f"'{code}'" for code in ACCESS_CODES)
    return f"coalesce(upper({attribute}) IN ({codes}), false)"


def decode_access_code(attribute: str) -> dict[str, str]:
    """Return a lookup expression for each of `BEHAVIOUR_COLUMNS`, keyed by name. An unknown code yields three nulls."""
    lookups = {}
    for index, name in enumerate(BEHAVIOUR_COLUMNS):
        entries = ", ".join(
            f"'{code}', '{values[index]}'"
            for code, values in ACCESS_CODES.items()
            if values[index]
        )
        lookups[name] = f"try_element_at(map({entries}), upper({attribute}))"
    return lookups


def has_side_effect() -> str:
    """Check whether a decoded field has a read or write side effect."""
    return "(write_effect IS NOT NULL OR read_effect IS NOT NULL)"
