"""Validate the child elements, element order and enumerated values of IP-XACT documents.

Parsing into columns loses order and drops unknown elements, so these checks use the raw text of each chunk. Elements
are extracted innermost first and replaced with empty tags, so each parent is left with only its direct children.
"""

from pyspark.sql import DataFrame

from regatlas.functions.columns import (
    with_sql_columns,
    string_array_literal,
    collect_matching,
)
from regatlas.functions.markup import NAMESPACE_PREFIX

# The children that IEEE 1685-2014 allows, in schema order. `|` joins those that may interleave; `*` means repeatable.
CONTENT_MODELS = {
    "reset": "value mask",
    "resets": "reset*",
    "field": """name displayName description accessHandles isPresent bitOffset resets typeIdentifier bitWidth volatile
        access enumeratedValues modifiedWriteValue writeValueConstraint readAction testable reserved parameters
        vendorExtensions""",
    "register": """name displayName description accessHandles isPresent dim* addressOffset typeIdentifier size volatile
        access field* alternateRegisters parameters vendorExtensions""",
    "addressBlock": """name displayName description accessHandles isPresent baseAddress typeIdentifier range width usage
        volatile access parameters register|registerFile* vendorExtensions""",
    "memoryMap": """name displayName description isPresent addressBlock|bank|subspaceMap* memoryRemap* addressUnitBits
        shared vendorExtensions""",
    "memoryMaps": "memoryMap*",
    "component": """vendor library name version busInterfaces indirectInterfaces channels remapStates addressSpaces
        memoryMaps model componentGenerators choices fileSets whiteboxElements cpus otherClockDrivers resetTypes
        description parameters assertions vendorExtensions""",
}
# Wrapper elements that must not be empty. Required leaf elements are checked with their values in `conformance`.
WRAPPER_ELEMENTS = ("resets", "memoryMaps")
# The values that the standard allows.
ENUMERATIONS = {
    "access": "read-only write-only read-write writeOnce read-writeOnce",
    "modifiedWriteValue": "oneToClear oneToSet oneToToggle zeroToClear zeroToSet zeroToToggle clear set modify",
    "readAction": "clear set modify",
    "usage": "memory register reserved",
    "shared": "yes no undefined",
    "volatile": "true false 1 0",
}

_NON_ELEMENT_PATTERN = r"(?s)<!--.*?-->|<\?.*?\?>|<!\[CDATA\[(?:([^<]*?)|.*?)\]\]>"
_ATTRIBUTES_PATTERN = r"(?:\s[^<>]*?)?"
_ANY_ELEMENT_PATTERN = rf"(?s)<([^\s<>/]+){_ATTRIBUTES_PATTERN}(?:/>|>.*?</\1\s*>)"


def check_structure(chunks: DataFrame) -> DataFrame:
    """Check the `text` of each chunk and return one row per document, violated `rule` and distinct `example`.

    The rules are `element_is_known`, `elements_in_order`, `wrapper_has_child` and `value_is_allowed`. The most
    common ordering violation is reported separately, as `resets_precede_bit_width`, so it doesn't mask the others.
    """
    extension_replace_args = f"r'{_element_pattern('vendorExtensions')}', '<{NAMESPACE_PREFIX}:vendorExtensions/>'"
    df = with_sql_columns(
        chunks,
        text=f"regexp_replace(regexp_replace(text, r'{_NON_ELEMENT_PATTERN}', '$1'), {extension_replace_args})",
    )
    for kind in CONTENT_MODELS:
        contents = f"regexp_extract_all(text, r'{_element_pattern(kind)}')"
        df = with_sql_columns(
            df,
            **{kind: contents},
            text=f"regexp_replace(text, r'{_element_pattern(kind)}', '<{NAMESPACE_PREFIX}:{kind}/>')",
        )
    map_entries = ", ".join(f"'{kind}', `{kind}`" for kind in CONTENT_MODELS)
    df = df.selectExpr("xml_name", f"explode(map({map_entries})) AS (kind, contents)")

    # Most elements of a kind have the same structure, so deduplicating leaves few rows to validate.
    children, invalid_values = (
        f"regexp_extract_all(content, r'{pattern}')"
        for pattern in (_ANY_ELEMENT_PATTERN, _invalid_enum_pattern())
    )
    structures_expr = f"array_distinct(transform(contents, content -> struct({children} AS children, {invalid_values} AS forbidden)))"
    structures = df.selectExpr(
        "xml_name", "kind", f"inline({structures_expr})"
    ).distinct()
    with_positions = with_sql_columns(
        structures,
        places=f"transform(children, child -> try_element_at({_child_positions_expr()}, kind || '/' || child))",
    )

    child, previous_child = (
        f"replace({name}, '{NAMESPACE_PREFIX}:')"
        for name in ("child", "get(children, n - 1)")
    )
    is_out_of_order = (
        "places[n].place < get(places, n - 1).place + int(NOT places[n].repeats)"
    )
    order_rule = f"if(kind = 'field' AND {child} = 'resets', 'resets_precede_bit_width', 'elements_in_order')"
    child_checks = [
        ("places[n] IS NULL", _violation_expr("'element_is_known'", child)),
        (
            is_out_of_order,
            _violation_expr(
                order_rule, f"concat({child}, ' after ', {previous_child})"
            ),
        ),
    ]
    wrapper_checks = [
        (
            f"kind IN {WRAPPER_ELEMENTS} AND array_size(children) = 0",
            _violation_expr("'wrapper_has_child'", "'empty'"),
        )
    ]
    value_violation = _violation_expr(
        "'value_is_allowed'", r"regexp_replace(value, r'^(\w+)[^>]*>', '$1 ')"
    )
    violations = f"""concat(
        flatten(transform(children, (child, n) -> {collect_matching(child_checks)})),
        {collect_matching(wrapper_checks)},
        transform(forbidden, value -> {value_violation})
    )"""
    return with_positions.selectExpr("xml_name", f"inline({violations})").distinct()


def _element_pattern(name: str) -> str:
    """Build a regex that matches the named element and captures its content."""
    return rf"(?s)<{NAMESPACE_PREFIX}:{name}{_ATTRIBUTES_PATTERN}(?:/>|>(.*?)</{NAMESPACE_PREFIX}:{name}\s*>)"


def _invalid_enum_pattern() -> str:
    """Build a regex that matches an enumerated element with an invalid value, capturing from tag name through text."""
    allowed = {name: "|".join(values.split()) for name, values in ENUMERATIONS.items()}
    invalid_patterns = (
        rf"{name}{_ATTRIBUTES_PATTERN}(?:/>|>(?!\s*(?:{values})\s*<)[^<]*)"
        for name, values in allowed.items()
    )
    return f"<{NAMESPACE_PREFIX}:({'|'.join(invalid_patterns)})"


def _child_positions_expr() -> str:
    """Build a SQL map from `kind/child` to the child's position in its parent (`place`) and whether it `repeats`."""
    positions = {
        f"{kind}/{NAMESPACE_PREFIX}:{child}": f"struct({position} AS place, {choice.endswith('*')} AS repeats)"
        for kind, model in CONTENT_MODELS.items()
        for position, choice in enumerate(model.split())
        for child in choice.removesuffix("*").split("|")
    }
    return f"map_from_arrays({string_array_literal(positions)}, array({', '.join(positions.values())}))"


def _violation_expr(rule: str, detail: str) -> str:
    return f"struct({rule} AS rule, concat(kind, ': ', {detail}) AS example)"
