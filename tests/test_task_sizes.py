"""Task count grows with the store's row count while task size stays bounded, regardless of compression ratio."""

import re
import shutil
import uuid
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import GroupedData
from regatlas.analysis.reuse import SheetSignatures
from regatlas.analysis.revisions import revision_diff
from regatlas.functions.columns import aliased_exprs
from regatlas.jobs.export import ResumableExport
from regatlas.operators import sheets
from regatlas.operators.lanes import SKEW_THRESHOLD_CONF, Lane, split_by_skew
from regatlas.operators.normalize import normalize_registers
from regatlas.operators.render import render_documents
from regatlas.operators.similarity import SetIndex
from regatlas.plans import all_queries
from regatlas.session import ROWS_PER_TASK_CONF
from regatlas.sources.documents import parse_documents, summarize_documents
from regatlas.sources.store import HEADERS, Store, get_ingested_table, read_table
from tests.support.frames import (
    assert_same_rows,
    run_duckdb_query,
    get_physical_plan,
    collect_rows,
    setting,
)
from tests.support.workbooks import to_arrow_table

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
N_ROWS, TASK_ROWS = 960, 120
SMALL_TASKS_CONF = NO_BROADCAST_CONF | {ROWS_PER_TASK_CONF: str(TASK_ROWS)}

QUERIES = [
    "name_clashes",
    "register_bit_coverage",
    "expand_arrays",
    "lead_register_names",
    "register_widths",
    "array_specs",
    "largest_expansions",
    "block_families",
    "similar_blocks",
    "breaking_changes",
    "invalid_names",
    "drop_incomplete",
    "dropped_rows",
    "element_names",
]


def get_partition_sizes(df):
    return [
        size
        for (size,) in collect_rows(
            df.groupBy(*aliased_exprs(task="spark_partition_id()")).count(), "count"
        )
    ]


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    """60 workbooks with two revisions each and `N_ROWS` register rows in total. Revision 2 changes all reset values."""
    tables = {
        name: []
        for name in (
            "workbooks",
            "sheets",
            "vendor_rows",
            "address_rows",
            "register_rows",
        )
    }
    for workbook_id in range(120):
        saved_at, name = (
            datetime(2025, 1, 1 + workbook_id % 2, tzinfo=UTC),
            f"ip{workbook_id // 2}",
        )
        tables["workbooks"].append(
            (workbook_id, f"team/{name}.xlsx", saved_at, saved_at, None)
        )
        for sheet_idx, (sheet, headers) in enumerate(
            zip(("version", "address_map", "uart"), HEADERS.values()), 1
        ):
            tables["sheets"].append((workbook_id, sheet, sheet_idx, list(headers)))
        tables["vendor_rows"].append((workbook_id, 1, "v", "l", name, "1"))
        tables["address_rows"].append((workbook_id, 1, "uart", "0x0", "0x100", None))
        for row_idx, field in enumerate(
            ("en", "en", "rsvd", "2x", "mode", "busy", f"rev{workbook_id % 2}", "data"),
            1,
        ):
            register_cells = (
                ("0x0", name) if row_idx < 8 else ("0x10", "lane{n}, n=0~1")
            )
            tables["register_rows"].append(
                (
                    workbook_id,
                    "uart",
                    row_idx,
                    *register_cells,
                    field,
                    f"[{row_idx}]",
                    "1",
                    "RW",
                    str(workbook_id % 2),
                )
            )
    tables["workbook_files"] = [
        (1, "team/empty.xlsx", saved_at, saved_at, None, None, None)
    ]
    store_dir = tmp_path_factory.mktemp("store")
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), store_dir / f"{name}.parquet")
    return str(store_dir)


def run_in_small_tasks(spark, store, query_name):
    """Run a query with `SMALL_TASKS_CONF` and return its result and the highest task count of any stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with setting(spark, SMALL_TASKS_CONF):
            result = all_queries()[query_name](spark, store).toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return result, max(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


@pytest.mark.parametrize("n_rows", [1_200, 4_800])
def test_task_count_scales_with_row_count_in_both_lanes(spark, n_rows):
    df = spark.range(n_rows).selectExpr("if(id % 2 = 0, id, NULL) AS key")
    with setting(spark, SMALL_TASKS_CONF | {SKEW_THRESHOLD_CONF: "100"}):
        regular_lane, skewed_lane = split_by_skew(df, ["key"]).lanes
        sizes = get_partition_sizes(regular_lane.rows)
    assert sum(sizes) == n_rows / 2 and max(sizes) < 1.5 * TASK_ROWS
    assert skewed_lane.tasks >= n_rows / 2 / TASK_ROWS


@pytest.mark.parametrize("name", QUERIES)
def test_queries_size_tasks_by_row_count_and_match_duckdb(spark, store, name):
    result, n_tasks = run_in_small_tasks(spark, store, name)
    assert result.num_rows > 0 and n_tasks >= N_ROWS / TASK_ROWS
    assert_same_rows(
        collect_rows(result),
        collect_rows(run_duckdb_query(store, name), *result.column_names),
    )


def test_filtering_lane_by_large_key_set_reuses_its_shuffle(spark):
    df = spark.range(N_ROWS).selectExpr("id AS key", "-id AS value")
    keys_df = spark.range(0, N_ROWS, 2).toDF("key")
    with setting(spark, SMALL_TASKS_CONF):
        filtered_df = (
            split_by_skew(df, ["key"]).only(keys_df).each(lambda lane: lane.rows)
        )
        assert re.findall(
            r"Exchange hashpartitioning\(\S+, (\d+)\)", get_physical_plan(filtered_df)
        ) == ["8", "8"]
        assert_same_rows(collect_rows(filtered_df, "key"), keys_df)


def test_fragments_are_sorted_in_bounded_range_partitions(spark, store):
    documents_df = spark.range(120).selectExpr(
        "id AS workbook_id", "id || '.xml' AS xml_name"
    )
    with setting(spark, SMALL_TASKS_CONF):
        assert (
            max(
                get_partition_sizes(
                    render_documents(Store.read(spark, store), documents_df)
                )
            )
            < 1.5 * TASK_ROWS
        )


def test_documents_are_summarized_without_sorting_their_elements(spark, tmp_path):
    (tmp_path / "empty.xml").write_text("<component/>")
    plan = (
        summarize_documents(parse_documents(spark, str(tmp_path)))
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert (
        plan.nodeName() == "Aggregate"
        and "array" not in plan.child().schema().catalogString()
    )


def test_conformance_check_sizes_tasks_by_row_count(spark, store):
    result, n_tasks = run_in_small_tasks(spark, store, "check_standard_conformance")
    assert n_tasks >= N_ROWS / TASK_ROWS
    assert (
        collect_rows(result, "rule", "n_violations", "example").count(
            ("field_name_unique", 1, "en")
        )
        == 60
    )


def test_revision_diff_compares_fields_in_bounded_partitions(spark, store):
    with setting(spark, SMALL_TASKS_CONF):
        diff_df = all_queries()["revision_diff"](spark, store)
        assert max(get_partition_sizes(diff_df)) < TASK_ROWS
        assert_same_rows(
            diff_df,
            collect_rows(run_duckdb_query(store, "revision_diff"), *diff_df.columns),
        )


def test_write_xml_output_is_independent_of_task_size(spark, store):
    result, n_tasks = run_in_small_tasks(spark, store, "write_xml")
    assert result.num_rows == 60 and n_tasks >= N_ROWS / TASK_ROWS
    assert_same_rows(collect_rows(result), all_queries()["write_xml"](spark, store))


SCANNING_QUERIES = [
    "register_bit_coverage",
    "expand_arrays",
    "lead_register_names",
    "register_widths",
    "array_specs",
    "largest_expansions",
    "revision_diff",
    "invalid_names",
    "drop_incomplete",
    "dropped_rows",
    "element_names",
]


@pytest.fixture(scope="module")
def split_store(store, tmp_path_factory):
    """A copy of `store` with its register rows split across 16 Parquet files."""
    store_dir = tmp_path_factory.mktemp("split")
    shutil.copytree(
        store,
        store_dir,
        ignore=shutil.ignore_patterns("register_rows.*"),
        dirs_exist_ok=True,
    )
    table = pq.read_table(f"{store}/register_rows.parquet")
    rows_per_file = N_ROWS // 16
    (store_dir / "register_rows.parquet").mkdir()
    for start in range(0, N_ROWS, rows_per_file):
        pq.write_table(
            table.slice(start, rows_per_file),
            store_dir / f"register_rows.parquet/{start}.parquet",
        )
    return str(store_dir)


def spy_on_first_argument(monkeypatch, target, name):
    """Patch a function or method and return a list that records the first argument of each call."""
    captured_args = []
    original = getattr(target, name)

    def spy(first_arg, *args):
        captured_args.append(first_arg)
        return original(first_arg, *args)

    monkeypatch.setattr(target, name, spy)
    return captured_args


@pytest.mark.parametrize("name", SCANNING_QUERIES)
def test_sheet_scan_partitions_are_bounded_before_shuffle(
    spark, store, split_store, monkeypatch, name
):
    scan_dfs = spy_on_first_argument(monkeypatch, sheets, "deal")
    with setting(spark, SMALL_TASKS_CONF):
        result_df = all_queries()[name](spark, split_store)
        assert max(get_partition_sizes(scan_dfs[0])) < 3 * TASK_ROWS
        assert_same_rows(
            result_df, collect_rows(run_duckdb_query(store, name), *result_df.columns)
        )


def test_ingested_table_scan_is_sized_by_row_count_without_changing_session_conf(
    spark, split_store, tmp_path
):
    expected_df = read_table(spark, split_store, "register_rows")
    table = get_ingested_table(spark, str(tmp_path), "register_rows")
    table.replace(expected_df.repartition(16))
    with setting(spark, SMALL_TASKS_CONF):
        original_conf = spark.conf.getAll
        actual_df = read_table(spark, str(tmp_path), "register_rows")
        assert actual_df.sparkSession is spark and spark.conf.getAll == original_conf
        assert max(get_partition_sizes(actual_df)) < 3 * TASK_ROWS
        table.upsert(expected_df.where("workbook_id < 10"))
        assert_same_rows(read_table(spark, str(tmp_path), "register_rows"), expected_df)


def test_signature_index_input_has_bounded_partitions(spark, monkeypatch):
    register_df = spark.range(N_ROWS).selectExpr(
        *(
            "id DIV 8 AS workbook_id",
            "if(id < 80, NULL, 'uart') AS sheet",
            "id % 8 AS row_idx",
            "hex(id) AS addr",
        ),
        *(
            "'r' || id AS reg",
            "'en' AS field",
            "'[0]' AS bits",
            "'1' AS width",
            "'RW' AS attribute",
        ),
        "'0' AS reset_value",
    )
    monkeypatch.setattr(
        SetIndex,
        "__init__",
        lambda index, members, threshold: setattr(index, "members", members),
    )
    with setting(spark, SMALL_TASKS_CONF):
        sizes = get_partition_sizes(SheetSignatures(register_df).index(0.8).members)
    assert sum(sizes) == N_ROWS and max(sizes) < 3.5 * TASK_ROWS


def test_tokens_are_ranked_in_bounded_partitions(spark, monkeypatch):
    # Sets come in identical pairs, and one token is shared by all sets.
    token_expr = "if(id % 4 = 0, -1, id DIV 8 * 4 + id % 4) AS token"
    members_df = spark.range(N_ROWS).selectExpr(
        "id DIV 4 AS id", "4L AS size", token_expr
    )
    ranked_dfs, original_running = [], Lane.running

    def spy_running(*args, **kwargs):
        ranked_dfs.append(original_running(*args, **kwargs))
        return ranked_dfs[-1]

    monkeypatch.setattr(Lane, "running", spy_running)
    with setting(spark, SMALL_TASKS_CONF | {SKEW_THRESHOLD_CONF: "100"}):
        pairs_df = SetIndex(members_df, 0.7).similar_pairs()
        assert max(get_partition_sizes(ranked_dfs[0].where("left > 0"))) < 2 * TASK_ROWS
        assert_same_rows(
            pairs_df,
            [(set_id, set_id + 1, 4, 1.0) for set_id in range(0, N_ROWS // 4, 2)],
        )


def test_fragment_scans_are_sized_by_row_count_before_sort(spark, store, monkeypatch):
    documents_df = spark.range(120).selectExpr(
        "id AS workbook_id", "id || '.xml' AS xml_name"
    )
    scan_dfs = spy_on_first_argument(
        monkeypatch, type(documents_df), "repartitionByRange"
    )
    with setting(spark, SMALL_TASKS_CONF):
        render_documents(Store.read(spark, store), documents_df)
        sizes = get_partition_sizes(scan_dfs[-1])
    assert sum(sizes) == 120 * 12 and sum(sizes) / len(sizes) < 3 * TASK_ROWS


def test_partial_export_shuffles_only_selected_workbooks(spark, store, monkeypatch):
    documents_df = spark.range(0, 120, 12).selectExpr(
        "id AS workbook_id", "id || '.xml' AS xml_name"
    )
    lanes = spy_on_first_argument(monkeypatch, Lane, "only")
    with setting(spark, SMALL_TASKS_CONF):
        assert (
            render_documents(Store.read(spark, store), documents_df).count() == 10 * 12
        )
        assert [lane.source.count() for lane in lanes] == [N_ROWS / 12]


@pytest.mark.parametrize("heavy_ids", [(7, 9), (7, "NULL"), ("NULL", "NULL")])
def test_skewed_sheet_scan_pushes_down_workbook_id_filter(
    spark, store, tmp_path, heavy_ids
):
    skewed_id_expr = "CASE WHEN workbook_id < 20 THEN {} WHEN workbook_id < 40 THEN {} ELSE workbook_id END".format(
        *heavy_ids
    )
    register_df = read_table(spark, store, "register_rows").selectExpr(
        "* EXCEPT (workbook_id)", f"{skewed_id_expr} AS workbook_id"
    )
    register_df.write.parquet(f"{tmp_path}/register_rows.parquet")
    with setting(spark, {SKEW_THRESHOLD_CONF: "100"}):
        _, skewed_lane = sheets.split_sheets_by_skew(
            read_table(spark, str(tmp_path), "register_rows")
        ).lanes
    assert skewed_lane.rows.count() == N_ROWS / 3
    assert re.search(
        r"PushedFilters: \[[^]]*workbook_id", get_physical_plan(skewed_lane.rows)
    )


def test_export_report_matches_full_parse_and_prunes_unused_fields(
    spark, store, tmp_path
):
    export = ResumableExport(Store.read(spark, store), str(tmp_path))
    export.run()
    report_df = export.report().drop("run_no")
    assert "bitOffset" not in get_physical_plan(report_df) and report_df.count() == 60
    assert_same_rows(
        report_df, summarize_documents(parse_documents(spark, export.folder))
    )


def test_skewed_group_forward_fill_sizes_tasks_by_row_count_not_weight(spark):
    df = spark.range(N_ROWS).selectExpr(
        "0 AS key", "id AS place", "if(id % 50 = 0, id, NULL) AS value"
    )
    with setting(spark, SMALL_TASKS_CONF | {SKEW_THRESHOLD_CONF: "100"}):
        _, skewed_lane = split_by_skew(df, ["key"], weight="10 * count(*)").lanes
        filled_df = skewed_lane.fill_down("place", value="value")
        assert len(get_partition_sizes(filled_df)) == N_ROWS / TASK_ROWS
        assert_same_rows(
            filled_df,
            [(0, position, position - position % 50) for position in range(N_ROWS)],
        )


@pytest.mark.parametrize("ids", [[], [None], [None, 3]])
def test_filter_sheets_handles_empty_keys_and_null_workbook_ids(spark, store, ids):
    keys_df = spark.createDataFrame(
        [(workbook_id, "uart") for workbook_id in ids],
        "workbook_id BIGINT, sheet STRING",
    )
    with setting(spark, SMALL_TASKS_CONF):
        filtered_sheets = sheets.filter_sheets(
            Store.read(spark, store).register_sheets, keys_df
        )
        assert collect_rows(
            filtered_sheets.each(lambda lane: lane.rows), "workbook_id"
        ) == [(3,)] * 8 * ids.count(3)


def test_filtered_skewed_sheets_are_split_without_rescanning_store(
    spark, store, tmp_path
):
    skewed_exprs = (
        "greatest(workbook_id, 19) AS workbook_id",
        "workbook_id * 8 + row_idx AS row_idx",
    )
    register_df = read_table(spark, store, "register_rows").selectExpr(
        "* EXCEPT (workbook_id, row_idx)", *skewed_exprs
    )
    register_df.write.parquet(f"{tmp_path}/register_rows.parquet")
    keys_df = spark.range(19, 30).selectExpr("id AS workbook_id", "'uart' AS sheet")
    with setting(spark, SMALL_TASKS_CONF | {SKEW_THRESHOLD_CONF: "100"}):
        filtered_sheets = sheets.filter_sheets(
            Store.read(spark, str(tmp_path)).register_sheets, keys_df
        )
        _, skewed_lane = filtered_sheets.lanes
        assert not any(
            "register_rows" in file for file in skewed_lane.rows.inputFiles()
        )
        actual_rows = collect_rows(normalize_registers(filtered_sheets))
    assert_same_rows(
        actual_rows, normalize_registers(register_df.where("workbook_id < 30"))
    )


FILLING_QUERIES = [
    "expand_arrays",
    "lead_register_names",
    "register_widths",
    "array_specs",
    "largest_expansions",
    "invalid_names",
    "drop_incomplete",
    "dropped_rows",
    "element_names",
]


@pytest.fixture(scope="module")
def long_sheet_store(store, tmp_path_factory):
    """A copy of `store` with all register rows in two revisions of one sheet. Some nulls forward-fill from row 1."""
    store_dir = tmp_path_factory.mktemp("long")
    shutil.copytree(
        store,
        store_dir,
        ignore=shutil.ignore_patterns("register_rows.*"),
        dirs_exist_ok=True,
    )
    rows = []
    for workbook_id in range(2):
        for i, field in enumerate(
            ("en", None, "rsvd", "2x", "mode", "busy", "irq", "data") * (N_ROWS // 16)
        ):
            name = f"r{i}" if i % 16 else f"lane{i}{{n}}, n=0~1"
            register_cells = (None, None) if i % 8 else (hex(i), name)
            attribute_and_reset = (
                None if i else "RW",
                None if i % 70 else str((workbook_id + i // 70) % 2),
            )
            rows.append(
                (
                    workbook_id,
                    "uart",
                    i + 1,
                    *register_cells,
                    field,
                    f"[{i % 8}]",
                    "1",
                    *attribute_and_reset,
                )
            )
    pq.write_table(
        to_arrow_table("register_rows", rows), store_dir / "register_rows.parquet"
    )
    return str(store_dir)


@pytest.mark.parametrize("name", FILLING_QUERIES)
def test_forward_fill_across_bands_avoids_full_sort_of_skewed_sheets(
    spark, long_sheet_store, monkeypatch, name
):
    sorted_row_counts = []
    original_agg = GroupedData.agg

    def spy_agg(grouped, *exprs):
        summary_df = original_agg(grouped, *exprs)
        if {"_band", "addr"} <= set(summary_df.columns):
            sorted_row_counts.append(grouped._df.count())
        return summary_df

    monkeypatch.setattr(GroupedData, "agg", spy_agg)
    with setting(spark, {SKEW_THRESHOLD_CONF: "470"}):
        result = all_queries()[name](spark, long_sheet_store).toArrow()
    assert_same_rows(
        collect_rows(result),
        collect_rows(run_duckdb_query(long_sheet_store, name), *result.column_names),
    )
    assert result.num_rows > 0 and 0 < max(sorted_row_counts) < N_ROWS / 8


@pytest.mark.parametrize("most_ids", [1_000, 10])
def test_changed_sheets_are_selected_with_hash_semi_join(
    spark, store, monkeypatch, most_ids
):
    monkeypatch.setattr(sheets, "MAX_BROADCAST_IDS", most_ids, raising=False)
    with setting(spark, SMALL_TASKS_CONF):
        diff_df = all_queries()["revision_diff"](spark, store)
        join_strategies = re.findall(
            r"(\w+)Join .*LeftSemi", get_physical_plan(diff_df)
        )
        assert_same_rows(
            diff_df,
            collect_rows(run_duckdb_query(store, "revision_diff"), *diff_df.columns),
        )
    assert join_strategies == ["BroadcastHash" if most_ids > 120 else "ShuffledHash"]


def test_sheet_key_hash_collision_does_not_affect_diff(spark, store, monkeypatch):
    monkeypatch.setattr(sheets, "row_hash", lambda *key_cols: "0L")
    pairs_df = spark.range(1).selectExpr("id + 1 AS workbook_id", "id AS previous_id")
    diff_df = revision_diff(Store.read(spark, store), pairs_df)
    expected = [
        row
        for row in collect_rows(
            run_duckdb_query(store, "revision_diff"), *diff_df.columns
        )
        if row[0] == 1
    ]
    assert expected
    assert_same_rows(diff_df, expected)
