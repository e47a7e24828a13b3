"""Helpers for generating IP-XACT XML."""

# The namespaces and schema location that IEEE 1685-2014 documents declare on their root element.
NAMESPACE_PREFIX = "ipxact"
NAMESPACE = "http://www.accellera.org/XMLSchema/IPXACT/1685-2014"
XSI_NAMESPACE = "http://www.w3.org/2001/XMLSchema-instance"
SCHEMA_LOCATION = f"{NAMESPACE} {NAMESPACE}/index.xsd"

# Characters that are invalid in XML 1.0, even when escaped.
_INVALID_XML_CHARS = r"\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}"


def start_tag(*names: str) -> str:
    """Return the start tags of the given elements, in order, as plain text rather than SQL."""
    return "".join(f"<{NAMESPACE_PREFIX}:{name}>" for name in names)


def end_tag(*names: str) -> str:
    """Return the end tags of the given elements, in order, as plain text rather than SQL."""
    return "".join(f"</{NAMESPACE_PREFIX}:{name}>" for name in names)


def escape_xml(text: str) -> str:
    """Escape `text` for use as element content. Characters that are invalid in XML are replaced with U+FFFD."""
    escaped = f"regexp_replace({text}, r'[{_INVALID_XML_CHARS}]', '�')"
    for character, entity in (
        ("'&'", "&amp;"),
        ("'<'", "&lt;"),
        ("'>'", "&gt;"),
        ("chr(13)", "&#13;"),
    ):
        escaped = f"replace({escaped}, {character}, '{entity}')"
    return rf"if({text} RLIKE r'[&<>\r{_INVALID_XML_CHARS}]', {escaped}, {text})"


def leaf_element(name: str, content: str) -> str:
    """Wrap already escaped content in an element. Null content yields an empty string."""
    return f"coalesce(concat('{start_tag(name)}', {content}, '{end_tag(name)}'), '')"


def text_elements(**expressions: str) -> str:
    """Render one element for each `tag=sql` pair, in order, with its text escaped."""
    return f"concat({', '.join(leaf_element(name, escape_xml(text)) for name, text in expressions.items())})"
