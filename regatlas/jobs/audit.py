"""Reconcile exported documents against their source workbooks."""

from pyspark.sql import DataFrame

from regatlas.functions.columns import with_sql_columns, collect_matching
from regatlas.jobs.export import ELEMENT_COUNT_COLUMNS, get_xml_folder
from regatlas.operators.blocks import (
    BLOCK_COLUMNS,
    IDENTITY_COLUMNS,
    get_address_blocks,
    get_complete_identities,
    add_block_positions,
)
from regatlas.operators.joins import lookup_join, union
from regatlas.operators.lanes import Lane, total
from regatlas.operators.registers import (
    FIELD_VALUE_COLUMNS,
    REGISTER_ORDER,
    decode_access,
    fields_in_registers,
)
from regatlas.operators.sheets import REGISTER_KEY, SHEET_KEY
from regatlas.sources.documents import (
    FIELD_POSITION_COLUMNS,
    flatten_documents,
    number_elements,
    parse_documents,
    summarize_documents,
)
from regatlas.sources.store import Store
from regatlas.storage.scratch import scratch_scope, materialize
from regatlas.storage.tables import Table

_FIELD_AUDIT_COLUMNS = (
    *BLOCK_COLUMNS,
    "reg",
    "addr",
    "reg_width",
    *FIELD_VALUE_COLUMNS,
)
_DOCUMENT_AUDIT_COLUMNS = (
    "well_formed",
    "right_namespace",
    *IDENTITY_COLUMNS,
    *ELEMENT_COUNT_COLUMNS,
)


def audit_export(store: Store, output: str) -> DataFrame:
    """Read back the documents exported from `store` to `output`, and return one row per field.

    The rows are written to the `document_fields` table. The `differences` table lists every document
    and field that is `missing`, `unexpected` or `altered`, and is empty if the export is correct. Altered
    rows include the mismatched `columns`; a malformed document or a wrong namespace counts as altered.
    """
    spark = store.workbooks.sparkSession
    written_documents = (
        Table(spark, f"{output}/manifest").read().where("status = 'written'")
    )
    with scratch_scope(spark):
        chunks = materialize(
            parse_documents(spark, get_xml_folder(output)).drop("text")
        )
        fields = flatten_documents(chunks).each(number_elements).where("field_pos > 0")
        fields = Table(spark, f"{output}/document_fields").replace(
            fields.select(*FIELD_POSITION_COLUMNS, *_FIELD_AUDIT_COLUMNS)
        )
        expected_documents = written_documents.join(
            get_complete_identities(store.vendor_rows), "workbook_id"
        )
        expected_documents = with_sql_columns(
            expected_documents, well_formed="true", right_namespace="true"
        )
        differences = [
            _find_mismatches(
                build_expected_fields(store, written_documents),
                fields,
                FIELD_POSITION_COLUMNS,
                _FIELD_AUDIT_COLUMNS,
            ),
            _find_mismatches(
                expected_documents,
                summarize_documents(chunks),
                ["xml_name"],
                _DOCUMENT_AUDIT_COLUMNS,
            ),
        ]
        Table(spark, f"{output}/differences").replace(union(differences))
    return fields


def build_expected_fields(store: Store, documents: DataFrame) -> DataFrame:
    """Derive the fields that the documents should contain from their source workbook rows."""
    blocks = add_block_positions(get_address_blocks(store.address_rows))
    blocks = lookup_join(
        blocks, documents.select("workbook_id", "xml_name"), "workbook_id"
    )

    def build_fields_with_positions(sheets: Lane) -> DataFrame:
        fields = sheets.running(
            fields_in_registers(sheets), REGISTER_KEY, ["row_idx"], field_pos=total("1")
        )
        fields = sheets.running(
            fields, SHEET_KEY, [*REGISTER_ORDER, "row_idx"], reg_pos=total("int(opens)")
        )
        return sheets.join(decode_access(fields), blocks)

    return (
        store.register_sheets.only(blocks)
        .each(build_fields_with_positions)
        .select(*FIELD_POSITION_COLUMNS, *_FIELD_AUDIT_COLUMNS)
    )


def _find_mismatches(
    expected: DataFrame, actual: DataFrame, join_keys, value_columns
) -> DataFrame:
    value_struct = f"struct({', '.join(value_columns)})"
    joined = expected.selectExpr(*join_keys, f"{value_struct} AS expected").join(
        actual.selectExpr(*join_keys, f"{value_struct} AS found"),
        list(join_keys),
        "full",
    )
    kind = "CASE WHEN found IS NULL THEN 'missing' WHEN expected IS NULL THEN 'unexpected' ELSE 'altered' END"
    mismatched_columns = collect_matching(
        (f"NOT expected.{column} <=> found.{column}", f"'{column}'")
        for column in value_columns
    )
    return joined.where("NOT expected <=> found").selectExpr(
        *join_keys,
        f"{kind} AS kind",
        f"CASE WHEN {kind} = 'altered' THEN array_join({mismatched_columns}, ',') END AS columns",
        "to_json(expected) AS expected",
        "to_json(found) AS found",
    )
