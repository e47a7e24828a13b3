"""The plans stay parallel and lean: few shuffles, narrow scans, and no hot key in a single task."""

import re
from collections import Counter
from itertools import product

import pytest

from regatlas.functions.columns import with_sql_columns, aliased_exprs
from regatlas.operators import joins
from regatlas.operators.blocks import summarize_unused_sheets
from regatlas.operators.joins import build_id_filter, lookup_join
from regatlas.operators.lanes import (
    SKEW_THRESHOLD_CONF,
    Lane,
    split_by_skew,
    greatest,
    latest,
    least,
    total,
)
from regatlas.operators.normalize import describe_rows, forward_fill
from regatlas.operators.registers import count_access_codes, field_records
from regatlas.operators.render import render_documents
from regatlas.operators.sheets import split_sheets_by_skew
from regatlas.operators.validation import ROW_ERRORS, row_issues, find_suspect_sheets
from regatlas.plans import components, quality, registers
from regatlas.sources.store import Store, read_table
from tests.support.frames import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    setting,
    shuffled_rows,
)
from tests.support.workbooks import to_arrow_table

# What a session with 24 cores and tables too large to broadcast or coalesce would do.
CLUSTER_LIKE_CONF = {
    SKEW_THRESHOLD_CONF: "1000",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.files.minPartitionNum": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_single_register_sheet(spark, n_rows, name="'all'"):
    """A single sheet whose rows all belong to one register."""
    return spark.range(1, n_rows + 1).selectExpr(
        *(
            "1L AS workbook_id",
            "'big' AS sheet",
            "id AS row_idx",
            "if(id = 1, '0x0', NULL) AS addr",
        ),
        *(
            f"if(id = 1, {name}, NULL) AS reg",
            "concat('f', id) AS field",
            "'[0]' AS bits",
            "'1' AS width",
        ),
        *("'RW' AS attribute", "'0' AS reset_value"),
    )


def largest_partition_fraction(frame):
    sizes = [
        size
        for (size,) in collect_rows(
            frame.groupBy(*aliased_exprs(task="spark_partition_id()")).count(), "count"
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "query",
    [
        registers.field_records,
        registers.group_registers,
        components.row_issues,
        quality.overlapping_registers,
    ],
    ids=lambda query: query.__name__,
)
def test_ordinary_sheets_take_one_shuffle_and_no_python(spark, sample_store, query):
    plan = get_physical_plan(query(spark, sample_store))
    assert plan.count("Exchange ") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_only_the_needed_columns_are_read(spark, sample_store):
    scanned = re.search(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(registers.register_widths(spark, sample_store)),
    )[1]
    assert re.findall(r"(\w+)#", scanned) == [
        "workbook_id",
        "sheet",
        "row_idx",
        "addr",
        "reg",
        "width",
    ]


@pytest.mark.parametrize(
    ("job", "expected"), [(components.render_xml, 3), (components.export_components, 4)]
)
def test_jobs_scan_the_register_rows_only_a_few_times(
    spark, sample_store, monkeypatch, job, expected
):
    scans = spark.sparkContext.accumulator(0)
    rows = read_table(spark, sample_store, "register_rows")

    def counted(batches):
        scans.add(1)
        return batches

    monkeypatch.setattr(
        Store,
        "register_rows",
        rows.coalesce(1).mapInArrow(counted, rows.schema).repartition(2),
    )
    job(spark, sample_store).collect()
    assert scans.value == expected


def test_registers_join_their_blocks_without_moving_again(spark, sample_store):
    plan = get_physical_plan(components.attach_registers(spark, sample_store))
    assert plan.count("REPARTITION_BY_COL") == 1 and "BroadcastExchange" not in plan
    assert "Exchange" not in plan[: plan.index("Generate")]


@pytest.mark.parametrize(
    "step", [forward_fill, describe_rows, field_records], ids=lambda step: step.__name__
)
def test_a_giant_register_is_spread_over_many_tasks(spark, step):
    with setting(spark, CLUSTER_LIKE_CONF):
        assert (
            largest_partition_fraction(step(make_single_register_sheet(spark, 20_000)))
            < 0.15
        )


def test_a_short_sheet_with_a_long_array_counts_as_heavy(spark):
    with setting(spark, CLUSTER_LIKE_CONF):
        assert [
            lane.sliced
            for lane in split_sheets_by_skew(
                make_single_register_sheet(spark, 50)
            ).lanes
        ] == [False]
        assert (
            largest_partition_fraction(
                field_records(make_single_register_sheet(spark, 50, "'r{n}, n=0~399'"))
            )
            < 0.15
        )


def test_one_wide_array_among_many_plain_registers_is_spread_over_tasks(spark):
    heads = {
        "addr": "if(row_idx > 30, hex(row_idx), addr)",
        "reg": "if(row_idx > 30, 'plain' || row_idx, reg)",
    }
    rows = with_sql_columns(
        make_single_register_sheet(spark, 230, "'r{n}, n=0~499'"), **heads
    )
    with setting(spark, CLUSTER_LIKE_CONF):
        assert largest_partition_fraction(field_records(rows)) < 0.15


def test_a_long_sheet_of_small_registers_gives_the_same_fields_without_weighing_them(
    spark,
):
    heads = {
        "addr": "if(row_idx % 3 = 1, hex(row_idx), NULL)",
        "reg": "if(row_idx % 3 = 1, 'r' || row_idx % 2000, NULL)",
    }
    rows = with_sql_columns(make_single_register_sheet(spark, 5_000), **heads)
    expected = collect_rows(field_records(rows))
    with setting(spark, CLUSTER_LIKE_CONF):
        assert split_sheets_by_skew(rows).lanes[1].small_by == {"addr", "reg"}
        assert split_sheets_by_skew(with_sql_columns(rows, reg="'same'")).lanes[
            1
        ].small_by == {"addr"}
        assert_same_rows(field_records(rows), expected)


def test_a_giant_document_is_rendered_by_many_tasks(spark):
    store = Store.of(
        vendor_rows=spark.createDataFrame(
            to_arrow_table("vendor_rows", [(1, 1, "v", "l", "n", "1")])
        ),
        address_rows=spark.createDataFrame(
            to_arrow_table("address_rows", [(1, 1, "big", "0", "4")])
        ),
        register_rows=make_single_register_sheet(spark, 20_000),
    )
    with setting(spark, CLUSTER_LIKE_CONF):
        assert (
            largest_partition_fraction(
                render_documents(
                    store, spark.sql("SELECT 1L AS workbook_id, 'a' AS xml_name")
                )
            )
            < 0.1
        )


@pytest.mark.parametrize("max_broadcast_rows", [100, 0])
def test_sliced_windows_equal_plain_windows(
    slicing_spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    key = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN id % 40 END"
    rows = slicing_spark.range(300).selectExpr(
        "id", f"{key} AS key", "if(id % 70 > 55, hash(id) % 9, NULL) AS value"
    )
    folds = {fold.__name__: fold("value") for fold in (total, least, greatest, latest)}
    folds |= {f"{name}_before": fold.before() for name, fold in folds.items()}

    def step(lane):
        swept = lane.running(lane.rows, ["key"], ["id"], **folds)
        return lane.totals(swept, ["key"], whole=total("value"), lowest=least("value"))

    divided = split_by_skew(rows, ["key"])
    assert [lane.sliced for lane in divided.lanes] == [False, True]
    assert_same_rows(divided.each(step), step(Lane(rows, ["key"])))


def test_adaptive_execution_can_split_a_lookup_between_two_aggregates(spark):
    many = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS text"
    )
    one = spark.range(60_000).groupBy(*aliased_exprs(key="id")).count()
    low_thresholds = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with setting(spark, CLUSTER_LIKE_CONF | low_thresholds):
        assert "skew=true" in get_physical_plan(
            lookup_join(many, one, "key")
            .groupBy("key")
            .agg(*aliased_exprs(a="max(text)", b="sum(count)"))
        )


@pytest.mark.parametrize(("limit", "broadcast"), [(3, True), (2, False)])
def test_a_batch_of_ids_is_broadcast_only_within_its_limit(
    spark, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", limit)
    with setting(spark, CLUSTER_LIKE_CONF):
        narrowed = build_id_filter(
            with_sql_columns(spark.range(3), id="id * 10"), "id"
        )(spark.range(100))
        assert ("BroadcastExchange" in get_physical_plan(narrowed)) == broadcast
        assert sorted(collect_rows(narrowed)) == [(0,), (10,), (20,)]


def test_screening_skips_only_sheets_without_errors(spark, odd_store):
    rows = read_table(spark, odd_store, "register_rows")
    faulty, everything = (
        set(collect_rows(frame, "workbook_id", "sheet"))
        for frame in (row_issues(rows, ROW_ERRORS), rows)
    )
    assert (
        set()
        < faulty
        <= set(collect_rows(find_suspect_sheets(Store.read(spark, odd_store))))
        < everything
    )


def test_only_the_rows_of_orphan_sheets_are_shuffled(spark):
    rows = with_sql_columns(
        make_single_register_sheet(spark, 10_000),
        workbook_id="row_idx % 2",
        sheet="'s' || row_idx % 50",
        reg="'all'",
    )
    sheets = spark.range(50).selectExpr("id % 2 AS workbook_id", "'s' || id AS sheet")
    blocks = sheets.where("sheet <> 's7'").withColumnRenamed("sheet", "block")
    with setting(spark, CLUSTER_LIKE_CONF):
        orphans = summarize_unused_sheets(
            Store.of(sheets=sheets, address_rows=blocks, register_rows=rows)
        )
        assert 200 <= shuffled_rows(orphans) < 400
        assert collect_rows(orphans) == [(1, "s7", 1, 200)]


@pytest.mark.parametrize("buckets", [1, 1_000])
def test_orphan_sheets_may_be_empty_repeated_or_lack_their_keys(
    spark, monkeypatch, buckets
):
    monkeypatch.setattr(joins, "FILTER_BUCKETS", buckets, raising=False)
    filled = [
        *((book, "uart") for book in range(20)),
        (1, ""),
        (None, "uart"),
        (1, None),
    ]
    unlisted, empty = (1, "unlisted"), (1, "empty")

    def orphans(listed):
        tables = {
            "sheets": listed * 2,
            "address_rows": [
                *((book, 1, "uart") for book in (None, *range(2, 20))),
                (1, 1, None),
                (1, 2, "UART"),
            ],
            "register_rows": [
                (*sheet, row, "0x0", "r", "f")
                for sheet in (*filled, unlisted)
                for row in (1, 2, 2)
            ],
        }
        return summarize_unused_sheets(
            Store(
                lambda name: spark.createDataFrame(to_arrow_table(name, tables[name]))
            )
        )

    counted = [(0, "uart", 1, 2), (1, "uart", 1, 2), (1, "", 1, 2)]
    assert_same_rows(
        orphans([*filled, empty]),
        [*counted, (*empty, 0, 0), (None, "uart", 0, 0), (1, None, 0, 0)],
    )
    assert_same_rows(orphans([]), [])


@pytest.mark.parametrize(("n_wanted", "most_others"), [(100, 1_500), (5_000, 5_000)])
def test_a_list_of_any_length_keeps_its_matches_with_a_bounded_broadcast(
    spark, monkeypatch, n_wanted, most_others
):
    sent = []
    monkeypatch.setattr(joins, "FILTER_BUCKETS", 100)
    monkeypatch.setattr(
        joins.F, "broadcast", lambda rows: sent.append(rows.count()) or rows
    )
    kept = joins.prefilter_by_keys(spark.range(10_000), spark.range(n_wanted), ["id"])
    assert_same_rows(kept.where(f"id < {n_wanted}"), spark.range(n_wanted))
    assert kept.count() - n_wanted < most_others and max(sent) <= 100


def test_access_codes_are_counted_without_shuffling_each_row(spark):
    rows = with_sql_columns(
        make_single_register_sheet(spark, 12_800),
        attribute="if(row_idx % 4 = 0, 'RO', 'RW')",
    )
    with setting(spark, CLUSTER_LIKE_CONF):
        codes = count_access_codes(rows.union(rows.where("row_idx % 7 = 0")))
        assert 0 < shuffled_rows(codes) < 1_000
        assert_same_rows(
            collect_rows(codes, "attribute", "n_rows"), [("RO", 3_200), ("RW", 9_600)]
        )


def test_each_row_counts_once_toward_its_access_code_whatever_its_keys(spark):
    numbers = [
        None,
        -(2**63),
        1 - 2**63,
        *range(-66, 130),
        2**32,
        2**53,
        2**53 + 1,
        2**63 - 1,
    ]
    cells = list(
        product([1, 2, None], ["uart", "", None], numbers, ["RW", "rw", "", None])
    )
    # Copies lie in other partitions, and not every place has every spelling.
    cells = [
        *cells[::3],
        *cells[::5],
        *((1, "uart", number, "RW") for number in numbers),
    ]
    rows = spark.createDataFrame(
        cells, "workbook_id BIGINT, sheet STRING, row_idx BIGINT, attribute STRING"
    )
    expected = Counter(
        attribute for *_, attribute in set(cells) if attribute is not None
    )
    assert_same_rows(
        collect_rows(count_access_codes(rows.union(rows)), "attribute", "n_rows"),
        expected.items(),
    )
    assert collect_rows(count_access_codes(rows.where("attribute IS NULL"))) == []
