"""SQL expressions for workbook paths (`team/project/name.xlsx`) and modification timestamps."""

# The maximum file name length on common file systems and HDFS.
MAX_NAME_BYTES = 255


def xml_name(path: str) -> str:
    """Derive a workbook's document name by replacing the last extension of its file name with `.xml`."""
    return rf"concat(regexp_replace(substring_index({path}, '/', -1), r'\.[^.]*\z', ''), '.xml')"


def is_valid_file_name(name: str) -> str:
    """Check that a file name is within the length limit and contains no NUL character."""
    return (
        f"(octet_length({name}) <= {MAX_NAME_BYTES} AND NOT contains({name}, chr(0)))"
    )


def folder_to_file_name(folder: str) -> str:
    """Encode a folder path as a unique file name. Handles nested, empty, `..` and arbitrarily long paths."""
    escaped = folder
    for character in "%/:\0":
        escaped = f"replace({escaped}, chr({ord(character)}), '%{ord(character):02X}')"
    name = f"concat('folder=', {escaped})"
    # An escaped path never contains `%%`, so a truncated name can't collide with an untruncated one.
    return f"if({is_valid_file_name(name)}, {name}, concat(left({name}, 50), '%%', left(sha2({folder}, 256), 32)))"


def parent_folder(path: str) -> str:
    """Extract the path before the last slash; empty if there is no slash."""
    return f"regexp_extract({path}, r'(?s)^(.*)/')"


def extract_team(path: str) -> str:
    """Extract the path before the first slash; empty if there is no slash."""
    return f"regexp_extract({path}, r'^([^/]*)/')"


def utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def micros_between(start: str, end: str) -> str:
    """Compute the number of microseconds from `start` to `end`."""
    return f"(unix_micros({end}) - unix_micros({start}))"
