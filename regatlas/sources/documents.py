"""Read IP-XACT documents into DataFrames.

A normal-sized document is parsed in one piece with the nested component schema. A large one is split
into chunks at block, register or field boundaries. Each chunk is wrapped in its enclosing elements to
form a standalone component, so that multiple tasks can parse the file in parallel.
Elements are matched by namespace, regardless of the prefixes a document binds to it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regatlas.functions.columns import with_sql_columns, aliased_exprs
from regatlas.functions.markup import (
    NAMESPACE,
    NAMESPACE_PREFIX,
    XSI_NAMESPACE,
    end_tag,
    start_tag,
)
from regatlas.operators.blocks import IDENTITY_COLUMNS
from regatlas.operators.lanes import Lane, Lanes, split_by_skew, latest, total
from regatlas.storage.files import find_files, list_files, read_chunks

CHUNK_BYTES = 2 * 2**20

FIELD_POSITION_COLUMNS = ("xml_name", "block_pos", "reg_pos", "field_pos")

# Mappings from leaf element to output column, one per hierarchy level.
_BLOCK_LEAVES = {
    "name": "block",
    "baseAddress": "block_offset",
    "range": "block_range",
    "width": "block_width",
}
_REGISTER_LEAVES = {"name": "reg", "addressOffset": "addr", "size": "reg_size"}
_FIELD_LEAVES = {
    "name": "field",
    "bitOffset": "bit_offset",
    "bitWidth": "width",
    "access": "access",
    "modifiedWriteValue": "write_effect",
    "readAction": "read_effect",
}
_ELEMENT_HIERARCHY = (
    "component",
    "memoryMaps",
    "memoryMap",
    "addressBlock",
    "register",
    "field",
)
_SPLIT_TAGS = _ELEMENT_HIERARCHY[3:]


def _child_path(*names: str) -> str:
    return ".".join(f"`{NAMESPACE_PREFIX}:{name}`" for name in names)


def _members(leaves=(), **nested: str) -> str:
    return ", ".join(
        f"{_child_path(name)}: {dtype}"
        for name, dtype in (dict.fromkeys(leaves, "STRING") | nested).items()
    )


def _array_schema(leaves=(), **nested: str) -> str:
    return f"ARRAY<STRUCT<{_members(leaves, **nested)}>>"


def _component_schema(blocks_schema: str) -> str:
    memory_maps = f"STRUCT<{_members(memoryMap=_array_schema(['name'], addressBlock=blocks_schema))}>"
    return f"STRUCT<{_members(IDENTITY_COLUMNS, memoryMaps=memory_maps)}, _corrupt_record: STRING>"


_FIELDS_SCHEMA = _array_schema(
    _FIELD_LEAVES, resets=f"STRUCT<{_members(reset=_array_schema(['value']))}>"
)
COMPONENT_SCHEMA = _component_schema(
    _array_schema(
        _BLOCK_LEAVES, register=_array_schema(_REGISTER_LEAVES, field=_FIELDS_SCHEMA)
    )
)
# Minimal schema for `summarize_documents`. Spark doesn't automatically prune unused fields from an XML schema.
SUMMARY_SCHEMA = _component_schema(
    _array_schema(
        ["name"], register=_array_schema(["name"], field=_array_schema(["name"]))
    )
)

# Match the root start tag (capturing its prefix) and the boundary between two same-tag siblings with that prefix.
_ROOT_TAG_PATTERN = rb"<((?:[^\s<>:/]+:)?)component(?:\s[^<>]*)?>"
_SPLIT_PATTERN = rf"</%(opening)b({'|'.join(_SPLIT_TAGS)})>(?=\s{{0,200}}<%(opening)b\1[\s>])".encode()


def parse_documents(
    spark: SparkSession,
    folder: str,
    chunk_bytes: int = CHUNK_BYTES,
    names: DataFrame | None = None,
    schema: str = COMPONENT_SCHEMA,
) -> DataFrame:
    """Parse all documents in a folder, or those in `names`, into one row per chunk with nested `blocks` and `text`.

    The chunk at `offset` 0 also carries the component identity and namespace. Materialize the columns
    you need before passing the result to `flatten_documents`, which scans it more than once.
    """
    files = list_files(spark, folder) if names is None else find_files(names, folder)
    chunks = with_sql_columns(
        read_chunks(files, folder, _ROOT_TAG_PATTERN, _SPLIT_PATTERN, chunk_bytes),
        text="CAST(content AS STRING)",
    )
    ancestors_by_tag = {
        name: _ELEMENT_HIERARCHY[: _ELEMENT_HIERARCHY.index(name)]
        for name in _SPLIT_TAGS
    }
    start_tag_cases = " ".join(
        f"WHEN '{name}' THEN '{start_tag(*ancestors)}'"
        for name, ancestors in ancestors_by_tag.items()
    )
    end_tag_cases = " ".join(
        f"WHEN '{name}' THEN '{end_tag(*reversed(ancestors))}'"
        for name, ancestors in ancestors_by_tag.items()
    )
    wrapped_text = f"concat(CASE starts_at {start_tag_cases} ELSE '' END, text, CASE stops_at {end_tag_cases} ELSE '' END)"
    parsed = with_sql_columns(
        _normalize_namespace_prefix(chunks), text=wrapped_text
    ).withColumn(
        "root", F.from_xml("text", schema, {"ignoreSurroundingSpaces": "false"})
    )
    is_parsed = (
        "root IS NOT NULL AND root._corrupt_record IS NULL AND is_valid_utf8(text)"
    )
    # The parser stops at the end of the root element, so trailing content must be validated separately.
    root_name = (
        r"regexp_extract(text, r'(?s)^(?:[^<]++|<!--.*?-->|<[?!])*+<([^\s/>]+)')"
    )
    root_end_tag = f"concat('</', {root_name}, '>')"
    ends_with_root = rf"substring(text, length(substring_index(text, {root_end_tag}, 1)) + 1) RLIKE r'^<[^<>]*>\s*\z'"
    xsi_prefix = f"get({_namespace_prefixes_sql(XSI_NAMESPACE, 'opening')}, 0)"
    location_pattern = rf"concat(r'\s\Q', {xsi_prefix}, r'\E:schemaLocation\s*=\s*[\x22\x27]([^\x22\x27]*)')"
    memory_maps = f"root.{_child_path('memoryMaps', 'memoryMap')}"
    return parsed.selectExpr(
        "name AS xml_name",
        "offset",
        "starts_at",
        "text",
        f"{is_parsed} AND {ends_with_root} AS well_formed",
        f"{root_name} = '{NAMESPACE_PREFIX}:component' AND array_size(prefixes) > 0 AS right_namespace",
        rf"nullif(regexp_replace(regexp_extract(opening, {location_pattern}), r'\s+', ' '), '') AS schema_location",
        *(f"root.{_child_path(name)} AS {name}" for name in IDENTITY_COLUMNS),
        f"get({memory_maps}.{_child_path('name')}, 0) AS memory_map",
        f"flatten(array_compact({memory_maps}.{_child_path('addressBlock')})) AS blocks",
    )


def summarize_documents(chunks: DataFrame) -> DataFrame:
    """Return one row per parsed document with its validity flags, identity and element counts."""
    registers = f"flatten(array_compact(blocks.{_child_path('register')}))"
    fields = f"flatten(array_compact({registers}.{_child_path('field')}))"

    def count_sql(elements: str, is_continuation: str = "false") -> str:
        return f"greatest(array_size({elements}) - int({is_continuation}), 0)"

    # The aggregation sorts its input, so compute the counts first to avoid sorting the nested arrays.
    count_exprs = {
        "n_blocks": count_sql(
            "blocks", "starts_at <=> 'register' OR starts_at <=> 'field'"
        ),
        "n_registers": count_sql(registers, "starts_at <=> 'field'"),
        "n_fields": count_sql(fields),
    }
    chunk_counts = with_sql_columns(chunks, **count_exprs)
    return chunk_counts.groupBy("xml_name").agg(
        *aliased_exprs(
            well_formed="every(well_formed)",
            right_namespace="min_by(right_namespace, offset)",
            **{
                name: f"min_by({name}, offset)"
                for name in ("schema_location", *IDENTITY_COLUMNS, "memory_map")
            },
            **{name: f"sum({name})" for name in count_exprs},
        )
    )


def flatten_documents(chunks: DataFrame) -> Lanes:
    """Explode chunks into flat element rows, split into lanes by document skew. `number_elements` adds positions."""

    def leaf_exprs(parent: str, columns: dict[str, str]) -> list[str]:
        return [
            f"{parent}.{_child_path(tag)} AS {column}"
            for tag, column in columns.items()
        ]

    rows = (
        chunks.selectExpr(
            "xml_name", "offset", "starts_at", "posexplode(blocks) AS (b, block)"
        )
        .selectExpr(
            "* EXCEPT (block)",
            f"struct({', '.join(leaf_exprs('block', _BLOCK_LEAVES))}) AS block_leaves",
            f"posexplode_outer(block.{_child_path('register')}) AS (r, register)",
        )
        .selectExpr(
            "* EXCEPT (register)",
            f"struct({', '.join(leaf_exprs('register', _REGISTER_LEAVES))}) AS register_leaves",
            f"posexplode_outer(register.{_child_path('field')}) AS (f, element)",
        )
        .selectExpr(
            "* EXCEPT (element, starts_at)",
            *leaf_exprs("element", _FIELD_LEAVES),
            f"get(element.{_child_path('resets', 'reset', 'value')}, 0) AS reset_value",
            f"coalesce(array_size(element.{_child_path('resets', 'reset')}), 0) AS n_resets",
            "coalesce(r, 0) = 0 AND coalesce(f, 0) = 0"
            " AND (b > 0 OR coalesce(starts_at, 'addressBlock') = 'addressBlock') AS opens_block",
            "r IS NOT NULL AND coalesce(f, 0) = 0 AND (b > 0 OR r > 0 OR NOT starts_at <=> 'field') AS opens_register",
        )
    )
    return split_by_skew(rows, ["xml_name"])


def number_elements(documents: Lane) -> DataFrame:
    """Return one row per field element, with its register and block and the positions of all three.

    An empty block or register yields one row, with its child positions set to 0. `opens_block` and
    `opens_register` flag the first row of each block and register.
    """
    order_by = ["offset", "b", "r", "f"]
    rows = documents.running(
        documents.rows,
        FIELD_POSITION_COLUMNS[:1],
        order_by,
        block_pos=total("int(opens_block)"),
        block_leaves=latest("CASE WHEN opens_block THEN block_leaves END"),
        register_leaves=latest(
            "CASE WHEN opens_block OR opens_register THEN register_leaves END"
        ),
    )
    rows = documents.running(
        rows, FIELD_POSITION_COLUMNS[:2], order_by, reg_pos=total("int(opens_register)")
    )
    rows = documents.running(
        rows,
        FIELD_POSITION_COLUMNS[:3],
        order_by,
        field_pos=total("int(f IS NOT NULL)"),
    )
    value_columns = (
        "block_leaves.*",
        "register_leaves.*",
        *_FIELD_LEAVES.values(),
        "reset_value",
        "n_resets",
    )
    elements = rows.select(
        *FIELD_POSITION_COLUMNS, "opens_block", "opens_register", *value_columns
    )
    return with_sql_columns(elements, reg_width="try_cast(reg_size AS BIGINT)")


def _normalize_namespace_prefix(chunks: DataFrame) -> DataFrame:
    """Add the `prefixes` bound to the IP-XACT namespace and rewrite their tags in `text` to the canonical prefix.

    A document that doesn't declare the namespace is left unchanged, so that it can still be parsed.
    """
    declared_prefixes = f"array_distinct({_namespace_prefixes_sql(NAMESPACE, 'concat_ws(chr(10), opening, text)')})"
    prefix_pattern = r"array_join(transform(prefixes, prefix -> if(prefix = '', '', concat(r'\Q', prefix, r':\E'))), '|')"
    disambiguated_text = f"if(array_contains(prefixes, '{NAMESPACE_PREFIX}'), text, regexp_replace(text, '(</?){NAMESPACE_PREFIX}:', '$1foreign:'))"
    normalized_text = rf"regexp_replace({disambiguated_text}, concat('(</?)(?:', {prefix_pattern}, r')(?=[\w.-]+[\s/>])'), '$1{NAMESPACE_PREFIX}:')"
    skip_rewrite = f"forall(prefixes, prefix -> prefix = '{NAMESPACE_PREFIX}') OR NOT is_valid_utf8(text)"
    return with_sql_columns(
        with_sql_columns(chunks, prefixes=declared_prefixes),
        text=f"if({skip_rewrite}, text, {normalized_text})",
    )


def _namespace_prefixes_sql(namespace: str, xml_expr: str) -> str:
    """Return SQL that extracts the prefixes bound to a namespace. A default namespace yields an empty prefix."""
    return rf"regexp_extract_all({xml_expr}, r'xmlns:?([^\s=]*)\s*=\s*[\x22\x27]\Q{namespace}\E[\x22\x27]')"
