"""Detect exact and near-duplicate register sheets."""

from pyspark.sql import DataFrame

from regatlas.functions.columns import with_sql_columns, aliased_exprs
from regatlas.functions.hashing import row_hash, set_fingerprint
from regatlas.operators.graphs import relabel
from regatlas.operators.joins import lookup_join
from regatlas.operators.lanes import Lane, deal, total
from regatlas.operators.normalize import forward_fill, normalize_registers
from regatlas.operators.sheets import SHEET_KEY, RegisterRows, per_sheet
from regatlas.operators.similarity import SetIndex
from regatlas.storage.scratch import materialize, materialize_dense

_LAYOUT_COLUMNS = (
    "reg",
    "addr",
    "reg_width",
    "field",
    "bit_offset",
    "width",
    "attribute",
    "reset_value",
)
_SHEET_KEY = f"struct({', '.join(SHEET_KEY)})"
_FIRST_SHEET = f"min({_SHEET_KEY})"


def find_identical_blocks(register_rows: RegisterRows) -> DataFrame:
    """Find sheets whose ordered fields match another sheet's, each with the first sheet of its duplicate group."""
    sheets = materialize(_fingerprint_layouts(register_rows))
    layout_groups = sheets.groupBy("layout").agg(
        *aliased_exprs(
            original=_FIRST_SHEET,
            n_copies="count(*)",
            n_workbooks="count(DISTINCT workbook_id)",
        )
    )
    return lookup_join(
        sheets, layout_groups.where("n_copies > 1"), "layout"
    ).selectExpr(
        *SHEET_KEY,
        "original.workbook_id AS first_workbook_id",
        "original.sheet AS first_sheet",
        "n_copies",
        "n_workbooks",
        "layout.size AS n_fields",
    )


def similar_blocks(register_rows: RegisterRows, threshold: float = 0.7) -> DataFrame:
    """Find pairs of distinct signatures that meet the Jaccard `threshold`, each represented by its first sheet."""
    signatures = SheetSignatures(register_rows)
    pairs = signatures.index(threshold).similar_pairs()
    for side in ("src", "dst"):
        pairs = lookup_join(
            pairs,
            signatures.variants.selectExpr(
                f"id AS {side}", f"original AS {side}_sheet"
            ),
            side,
        )
    return with_sql_columns(
        pairs, a="least(src_sheet, dst_sheet)", b="greatest(src_sheet, dst_sheet)"
    ).selectExpr(
        "a.workbook_id AS workbook_a",
        "a.sheet AS sheet_a",
        "b.workbook_id AS workbook_b",
        "b.sheet AS sheet_b",
        "n_shared",
        "jaccard",
    )


def block_families(register_rows: RegisterRows, threshold: float = 0.8) -> DataFrame:
    """Cluster sheets into families, the connected components of the signature similarity graph."""
    signatures = SheetSignatures(register_rows)
    variants = relabel(
        with_sql_columns(signatures.variants, family="id"),
        signatures.index(threshold).families(),
        "family",
    )
    families = variants.groupBy("family").agg(
        *aliased_exprs(
            founder="min(original)", n_sheets="sum(n_copies)", n_variants="count(*)"
        )
    )
    signature_families = lookup_join(
        variants.select("signature", "family"), families, "family"
    )
    return lookup_join(signatures.sheets, signature_families, "signature").selectExpr(
        *SHEET_KEY,
        "founder.workbook_id AS family_workbook_id",
        "founder.sheet AS family_sheet",
        "n_sheets",
        "n_variants",
    )


class SheetSignatures:
    """Per-sheet signatures: the set of forward-filled (register, field) pairs, including padding fields.

    `sheets` has one row per sheet with its signature. `variants` has one row per distinct signature with an `id`,
    its number of copies and its first sheet, so that exact duplicates are left out of the similarity join.
    """

    def __init__(self, register_rows: RegisterRows):
        self._tokens = materialize_dense(_hash_name_pairs(register_rows))
        self.sheets = materialize(
            self._tokens.groupBy(*SHEET_KEY).agg(
                *aliased_exprs(signature=set_fingerprint("token"))
            )
        )
        variants = self.sheets.groupBy("signature").agg(
            *aliased_exprs(original=_FIRST_SHEET, n_copies="count(*)")
        )
        self.variants = materialize(
            with_sql_columns(variants, id="monotonically_increasing_id()")
        )

    def index(self, threshold: float) -> SetIndex:
        representatives = self.variants.select("original", "id", "signature.size")
        weights = with_sql_columns(
            self.sheets, original=_SHEET_KEY, weight="signature.size"
        )
        tokens_by_sheet = deal(
            self._tokens.selectExpr(f"{_SHEET_KEY} AS original", "token"),
            ["original"],
            weights,
        )
        variant_tokens = tokens_by_sheet.each(
            lambda lane: lane.join(lane.rows, representatives)
        )
        return SetIndex(
            materialize_dense(variant_tokens.select("id", "size", "token")), threshold
        )


@per_sheet
def _fingerprint_layouts(sheets: Lane) -> DataFrame:
    fields = with_sql_columns(normalize_registers(sheets), attribute="upper(attribute)")
    fields = sheets.running(fields, SHEET_KEY, ["row_idx", "n"], place=total("1"))
    return fields.groupBy(*SHEET_KEY).agg(
        *aliased_exprs(layout=set_fingerprint("place", *_LAYOUT_COLUMNS))
    )


@per_sheet
def _hash_name_pairs(sheets: Lane) -> DataFrame:
    rows = forward_fill(sheets).where("reg IS NOT NULL AND field IS NOT NULL")
    return rows.selectExpr(
        *SHEET_KEY, f"{row_hash('reg', 'field')} AS token"
    ).distinct()
