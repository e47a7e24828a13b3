"""Validate documents against IEEE 1685-2014, for the elements that a register map uses.

The rules are defined here, so no schema file has to be fetched. `schema` rules cover well-formedness, names,
required elements, uniqueness and all checks in `structure`; `consistency` rules cover the semantics of the values.
Numbers may be decimal or `0x` hex, as in the sheets. Reset values may also be HDL literals.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from regatlas.analysis.structure import check_structure
from regatlas.functions import numbers
from regatlas.functions.columns import with_sql_columns, aliased_exprs, collect_matching
from regatlas.functions.markup import NAMESPACE
from regatlas.operators.joins import union
from regatlas.operators.lanes import Lane, greatest, total
from regatlas.sources.documents import (
    FIELD_POSITION_COLUMNS,
    flatten_documents,
    number_elements,
    parse_documents,
    summarize_documents,
)
from regatlas.storage.scratch import scratch_scope, materialize
from regatlas.storage.tables import Table

SCHEMA, CONSISTENCY = "schema", "consistency"

_NAME_CHAR_PATTERN = r"[\p{L}\p{Nd}\p{M}._:-]"


def _is_invalid_xml_name(column: str) -> str:
    return rf"NOT coalesce({column} RLIKE r'^\s*[\p{{L}}_:]{_NAME_CHAR_PATTERN}*\s*\z', false)"


def _is_invalid_nmtoken(column: str) -> str:
    return rf"NOT coalesce({column} RLIKE r'^\s*{_NAME_CHAR_PATTERN}+\s*\z', false)"


def _is_blank(column: str) -> str:
    return f"coalesce(trim({column}), '') = ''"


def _violates_minimum(raw_col: str, parsed_col: str, minimum: int) -> str:
    return (
        f"NOT {_is_blank(raw_col)} AND NOT coalesce({parsed_col} >= {minimum}, false)"
    )


# Maps each rule name to (level, violation condition, column to report as the example).
Rules = Mapping[str, tuple[str, str, str]]

DOCUMENT_RULES: Rules = {
    "root_in_namespace": (SCHEMA, "NOT right_namespace", "xml_name"),
    "schema_location_given": (
        SCHEMA,
        f"contains(schema_location, '{NAMESPACE} ') IS NOT TRUE",
        "schema_location",
    ),
    "vendor_is_name": (SCHEMA, _is_invalid_xml_name("vendor"), "vendor"),
    "library_is_name": (SCHEMA, _is_invalid_xml_name("library"), "library"),
    "component_name_is_token": (SCHEMA, _is_invalid_nmtoken("name"), "name"),
    "version_is_token": (SCHEMA, _is_invalid_nmtoken("version"), "version"),
    "memory_map_has_name": (
        SCHEMA,
        f"n_blocks > 0 AND {_is_invalid_xml_name('memory_map')}",
        "memory_map",
    ),
}
BLOCK_RULES: Rules = {
    "block_has_name": (SCHEMA, _is_invalid_xml_name("block"), "block"),
    "block_has_base_address": (SCHEMA, _is_blank("block_offset"), "block"),
    "block_has_range": (SCHEMA, _is_blank("block_range"), "block"),
    "block_has_width": (SCHEMA, _is_blank("block_width"), "block"),
    "base_address_is_number": (
        CONSISTENCY,
        _violates_minimum("block_offset", "block_start", 0),
        "block_offset",
    ),
    "range_is_positive": (
        CONSISTENCY,
        _violates_minimum("block_range", "block_size", 1),
        "block_range",
    ),
    "block_width_is_positive": (
        CONSISTENCY,
        _violates_minimum("block_width", "bus_width", 1),
        "block_width",
    ),
}
REGISTER_RULES: Rules = {
    "register_has_name": (SCHEMA, _is_invalid_xml_name("reg"), "reg"),
    "register_has_offset": (SCHEMA, _is_blank("addr"), "reg"),
    "register_has_size": (SCHEMA, _is_blank("reg_size"), "reg"),
    "register_has_field": (SCHEMA, "field_pos = 0", "reg"),
    "offset_is_number": (
        CONSISTENCY,
        _violates_minimum("addr", "register_start", 0),
        "addr",
    ),
    "size_is_positive": (
        CONSISTENCY,
        _violates_minimum("reg_size", "reg_width", 1),
        "reg_size",
    ),
    "size_within_block_width": (CONSISTENCY, "reg_width > bus_width", "reg"),
    "register_within_block": (
        CONSISTENCY,
        "register_size > block_size - register_start",
        "reg",
    ),
}
FIELD_RULES: Rules = {
    "field_has_name": (SCHEMA, _is_invalid_xml_name("field"), "field"),
    "field_has_bit_offset": (SCHEMA, _is_blank("bit_offset"), "field"),
    "field_has_bit_width": (SCHEMA, _is_blank("width"), "field"),
    "reset_has_value": (
        SCHEMA,
        f"n_resets > 0 AND {_is_blank('reset_value')}",
        "field",
    ),
    "bit_offset_is_number": (
        CONSISTENCY,
        _violates_minimum("bit_offset", "field_start", 0),
        "bit_offset",
    ),
    "bit_width_is_positive": (
        CONSISTENCY,
        _violates_minimum("width", "field_size", 1),
        "width",
    ),
    "field_within_register": (
        CONSISTENCY,
        "field_size > try_subtract(reg_width, field_start)",
        "field",
    ),
    "reset_is_number": (
        CONSISTENCY,
        _violates_minimum("reset_value", "reset_size", 1),
        "reset_value",
    ),
    "reset_within_field": (
        CONSISTENCY,
        "field_size > 0 AND reset_size > field_size",
        "reset_value",
    ),
}
# Rules that compare siblings: the blocks of a memory map, the registers of a block or the fields of a register.
SIBLING_RULES: Rules = {
    "name_unique": (SCHEMA, "name IS NOT NULL AND uses > 1", "name"),
    "overlaps_no_other": (CONSISTENCY, "size > 0 AND start <= reach", "name"),
}

# Maps each element kind, outermost first, to (row predicate, name column, rules).
_ELEMENT_SPECS = {
    "block": ("opens_block", "block", BLOCK_RULES),
    "register": ("opens_register", "reg", REGISTER_RULES),
    "field": ("field_pos > 0", "field", FIELD_RULES),
}
_POSITION_COLUMNS = FIELD_POSITION_COLUMNS[1:]


def check_conformance(
    spark: SparkSession, folder: str, output: str, names: DataFrame | None = None
) -> DataFrame:
    """Validate the documents in `folder`, or only those in `names`, and write all violations to the `violations` table.

    Returns the `conformance` table: one row per document and violated rule, with the violation
    count and the first violation. A document without violations has a single row with a null rule.
    """
    with scratch_scope(spark):
        parsed = parse_documents(spark, folder, names=names)
        chunks = materialize(parsed.drop("text"))
        documents = materialize(summarize_documents(chunks))

        malformed_expr = _violated_rules_expr(
            {"well_formed": (SCHEMA, "true", "xml_name")}
        )
        violations_expr = f"inline(if(well_formed, {_violated_rules_expr(DOCUMENT_RULES)}, {malformed_expr}))"
        document_violations = documents.selectExpr("xml_name", violations_expr)
        structure_violations = check_structure(parsed).join(
            documents.where("well_formed"), "xml_name", "left_semi"
        )
        element_violations = flatten_documents(chunks).each(_check_elements)
        all_violations = union(
            [
                element_violations,
                document_violations,
                with_sql_columns(structure_violations, level=f"'{SCHEMA}'"),
            ]
        )
        violations = Table(spark, f"{output}/violations").replace(all_violations)

        first_violation = f"min(struct({', '.join(_POSITION_COLUMNS)}, example))"
        rule_summary = violations.groupBy("xml_name", "rule", "level").agg(
            *aliased_exprs(n="count(*)", first=first_violation)
        )
        report = documents.select("xml_name").join(rule_summary, "xml_name", "left")
        report = report.selectExpr(
            "xml_name", "rule", "level", "coalesce(n, 0) AS n_violations", "first.*"
        )
        return Table(spark, f"{output}/conformance").replace(report)


def _check_elements(documents: Lane) -> DataFrame:
    """Apply the per-element rules, then project all three element kinds to one narrow schema to compare siblings."""
    rows = with_sql_columns(
        number_elements(documents),
        block_start=numbers.address_number("block_offset"),
        block_size=numbers.address_number("block_range"),
        bus_width=numbers.address_number("block_width"),
        register_start=numbers.address_number("addr"),
        register_size="ceil(reg_width / 8)",
        field_start=numbers.address_number("bit_offset"),
        field_size=f"coalesce({numbers.int32('width')}, {numbers.address_number('width')})",
        reset_size=f"length(bin({numbers.reset_bits('reset_value')}))",
    )

    def build_struct(depth: int, kind: str, name_col: str, rules: Rules) -> str:
        location = f"array({', '.join(_POSITION_COLUMNS[:depth])}) AS parent, {_POSITION_COLUMNS[depth]} AS position"
        extent = f"{kind}_start AS start, {kind}_size AS size"
        return f"struct('{kind}' AS kind, {location}, {name_col} AS name, {extent}, {_violated_rules_expr(rules)} AS own)"

    cases = [
        (predicate, build_struct(depth, kind, *rest))
        for depth, (kind, (predicate, *rest)) in enumerate(_ELEMENT_SPECS.items())
    ]
    elements = rows.selectExpr("xml_name", f"inline({collect_matching(cases)})")
    parent_key = ["xml_name", "parent"]
    max_previous_end = greatest(
        "CASE WHEN size > 0 THEN try_add(start, size - 1) END"
    ).before()
    elements = documents.running(
        elements, parent_key, ["start", "position"], reach=max_previous_end
    )
    elements = documents.running(
        elements, [*parent_key, "name"], ["position"], uses=total("1")
    )
    position_exprs = (
        f"get(array_append(parent, position), {depth}) AS {name}"
        for depth, name in enumerate(_POSITION_COLUMNS)
    )
    sibling_violations = _violated_rules_expr(SIBLING_RULES, prefix="concat(kind, '_')")
    return elements.selectExpr(
        "xml_name", *position_exprs, f"inline(concat(own, {sibling_violations}))"
    )


def _violated_rules_expr(rules: Rules, prefix: str = "''") -> str:
    """Build a SQL expression for the array of rules that a row violates."""
    return collect_matching(
        (
            condition,
            f"struct(concat({prefix}, '{rule}') AS rule, '{level}' AS level, {example} AS example)",
        )
        for rule, (level, condition, example) in rules.items()
    )
