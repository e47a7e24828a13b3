"""Rank registers by outlier score, so that a designer can review the most unusual ones first.

Each register is described by a few low-cardinality categorical features. The model is the frequency
of each feature value, and a register's score is its surprisal under that model, in bits.
"""

from pyspark.sql import DataFrame

from regatlas.functions import access, numbers
from regatlas.functions.columns import with_sql_columns, aliased_exprs
from regatlas.operators.lanes import Lane, running, total
from regatlas.operators.normalize import normalize_registers
from regatlas.operators.registers import decode_access, aggregate_registers
from regatlas.operators.sheets import REGISTER_KEY, RegisterRows, per_sheet
from regatlas.storage.scratch import materialize

# A feature value is reported as a reason if it occurs in fewer than 1 in 2^5 designs.
MIN_SURPRISAL_BITS = 5

_ACCESS_TYPES = sorted(
    {access_type for access_type, _, _ in access.ACCESS_CODES.values()}
)


def _log2_bucket_expr(value_expr: str) -> str:
    return f"if({value_expr} > 0, concat('up to ', shiftleft(1L, int(ceil(log2({value_expr}))))), 'none')"


FEATURE_EXPRS = {
    "size": f"if(reg_width BETWEEN 1 AND 64, CAST(reg_width AS STRING), {_log2_bucket_expr('reg_width')})",
    "fields": _log2_bucket_expr("n_fields"),
    "access": "access_types",
    "side effects": "CASE n_side_effects WHEN 0 THEN 'none' WHEN n_fields THEN 'all' ELSE 'some' END",
    "address": """CASE
        WHEN offset IS NULL THEN 'no number'
        WHEN offset % greatest(reg_width DIV 8, 1) = 0 THEN 'aligned'
        ELSE 'unaligned'
    END""",
    "bits": """CASE
        WHEN n_placed < n_fields THEN 'not all placed'
        WHEN top_bit > reg_width THEN 'beyond the size'
        WHEN used_bits > top_bit - low_bit THEN 'overlapping'
        WHEN used_bits < top_bit - low_bit THEN 'scattered'
        ELSE 'contiguous'
    END""",
    "reset": """CASE
        WHEN n_resets < n_fields THEN 'not all numbers'
        WHEN overflows THEN 'too large'
        WHEN starts_set THEN 'some bits set'
        ELSE 'zero'
    END""",
    "longest field name": _log2_bucket_expr("longest_name"),
}


@per_sheet
def register_traits(sheets: Lane) -> DataFrame:
    """Return each register with its `traits`, an array of `feature: value` strings."""
    fields = with_sql_columns(
        decode_access(normalize_registers(sheets)),
        low="CAST(try_cast(bit_offset AS INT) AS BIGINT)",
        size=numbers.int32("width"),
        reset=numbers.reset_bits("reset_value"),
    )
    access_type_exprs = ", ".join(
        f"if(any(access = '{access_type}'), '{access_type}', NULL)"
        for access_type in _ACCESS_TYPES
    )
    register_stats = aggregate_registers(
        fields,
        access_types=f"concat_ws(' + ', {access_type_exprs}, if(any(access IS NULL), 'unknown', NULL))",
        n_side_effects=f"count_if({access.has_side_effect()})",
        n_placed="count(low + size)",
        low_bit="min(low)",
        top_bit="max(low + size)",
        used_bits="sum(size)",
        n_resets="count(reset)",
        overflows="any(length(bin(reset)) > size)",
        starts_set="any(reset <> 0)",
        longest_name="max(length(field))",
    )
    feature_exprs = ", ".join(
        f"concat('{feature}: ', {value_expr})"
        for feature, value_expr in FEATURE_EXPRS.items()
    )
    return with_sql_columns(
        register_stats, offset=numbers.address_number("addr")
    ).selectExpr(*REGISTER_KEY, f"array({feature_exprs}) AS traits")


def rank_outlier_registers(register_rows: RegisterRows) -> DataFrame:
    """Return each register design with its surprisal rank (`place`), first instance and rare feature values.

    Registers with the same features and name, ignoring digits, are deduplicated into one design. This keeps
    a widely copied sheet or a long register array from skewing the frequencies or dominating the ranking.
    """
    designs = register_traits(register_rows).groupBy(
        "traits", *aliased_exprs(stem="regexp_replace(reg, '[0-9]+', '')")
    )
    designs = materialize(
        designs.agg(
            *aliased_exprs(
                first=f"min(struct({', '.join(REGISTER_KEY)}))", n_copies="count(*)"
            )
        )
    )

    by_feature_value = designs.selectExpr("explode(traits) AS trait").groupBy("trait")
    surprisals = by_feature_value.agg(
        *aliased_exprs(bits=f"log2({designs.count()} / count(*))")
    )
    # There are only a few hundred possible feature values in total, so the model fits in a single map.
    model = surprisals.selectExpr(
        "map_from_entries(collect_list(struct(trait, bits)))"
    ).scalar()
    scored = designs.withColumn("model", model).selectExpr(
        "first.*",
        "aggregate(traits, 0D, (bits, trait) -> bits + model[trait]) AS score",
        f"array_join(filter(traits, trait -> model[trait] > {MIN_SURPRISAL_BITS}), '; ') AS reasons",
        "n_copies",
    )
    # A global ranking puts all designs in one group, which `running` splits into slices if it is large.
    with_sort_keys = materialize(
        with_sql_columns(scored, ranking="0", usualness="-score")
    )
    ranked = running(
        with_sort_keys, ["ranking"], ["usualness", *REGISTER_KEY], place=total("1")
    )
    return ranked.select("place", *scored.columns)
