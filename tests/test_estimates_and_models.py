"""Tests that compare approximate aggregates with exact results and evaluate models on held-out data."""

from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest

from regatlas.learning import clusters
from regatlas.learning.access_codes import suggest_access_codes
from regatlas.plans import collection
from regatlas.plans.files import MIDYEAR
from regatlas.sources.store import Store
from regatlas.storage.tables import Table
from tests.support.frames import assert_same_rows, run_duckdb_query, collect_rows
from tests.support.workbooks import UART, Workbook, write_store


@pytest.fixture(scope="module")
def store(tmp_path_factory, sample_store, odd_books):
    return write_store(
        tmp_path_factory.mktemp("mixed"), odd_books, on_top_of=sample_store
    )


def test_distinct_name_estimates_are_close_to_exact_counts(spark, store):
    vendors = dict(
        collect_rows(
            run_duckdb_query(store, "component_headers"), "workbook_id", "vendor"
        )
    )
    names_by_group = defaultdict(list)
    for workbook_id, reg, field in collect_rows(
        run_duckdb_query(store, "normalize_registers"), "workbook_id", "reg", "field"
    ):
        if vendors.get(workbook_id) is not None:
            for group in (("vendor", vendors[workbook_id]), ("total", None)):
                names_by_group[group].append((reg, field))

    estimates = collect_rows(collection.distinct_name_estimates(spark, store))
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*group, len(rows)) for group, rows in names_by_group.items()],
    )
    for grain, vendor, _, *approx_counts in estimates:
        assert approx_counts == pytest.approx(
            [len(set(column)) for column in zip(*names_by_group[grain, vendor])],
            rel=0.03,
        )


def test_sheet_size_quantiles_are_within_rank_tolerance(spark, store):
    libraries = dict(
        collect_rows(
            run_duckdb_query(store, "component_headers"), "workbook_id", "library"
        )
    )
    sizes_by_library = defaultdict(list)
    for size, workbook_id in sorted(
        collect_rows(run_duckdb_query(store, "sheet_totals"), "n_fields", "workbook_id")
    ):
        sizes_by_library[libraries.get(workbook_id)].append(size)
    del sizes_by_library[None]

    quantiles = collect_rows(collection.sheet_size_quantiles(spark, store))
    expected = [
        (library, pct, len(sizes), sizes[-1])
        for library, sizes in sizes_by_library.items()
        for pct in (50, 90, 99)
    ]
    assert_same_rows([row[:4] for row in quantiles], expected)
    for library, pct, n_sheets, _, estimate in quantiles:
        assert any(
            size == estimate and abs(rank - pct * n_sheets / 100) <= 1
            for rank, size in enumerate(sizes_by_library[library], 1)
        )


def test_access_code_predictions_beat_baseline_without_label_leakage(
    spark, sample_store, tmp_path
):
    loaded_store = Store.read(spark, sample_store)
    predictions_df = collection.suggest_access_codes(spark, sample_store, str(tmp_path))
    [report] = Table(spark, f"{tmp_path}/accuracy").read().collect()
    labelled_pairs = [
        (label, prediction)
        for label, prediction in collect_rows(
            predictions_df, "given_code", "predicted_code"
        )
        if label
    ]
    assert report.accuracy == pytest.approx(
        np.mean([label == prediction for label, prediction in labelled_pairs])
    )
    assert report.baseline_accuracy == pytest.approx(
        np.mean([label == report.baseline_code for label, _ in labelled_pairs])
    )
    assert 1 - report.accuracy < (1 - report.baseline_accuracy) / 2
    assert all(
        0 <= confidence <= 1
        for (confidence,) in collect_rows(predictions_df, "confidence")
    )

    holdout_flags_df = loaded_store.workbooks.select(
        "workbook_id", (loaded_store.workbooks.modified_at >= MIDYEAR).alias("later")
    )
    relabelled_df = loaded_store.register_rows.join(
        holdout_flags_df, "workbook_id"
    ).selectExpr("* EXCEPT (attribute)", "if(later, 'W1T', attribute) AS attribute")
    original_predictions = collect_rows(predictions_df.drop("given_code"))
    rerun_df = suggest_access_codes(
        Store.of(workbooks=loaded_store.workbooks, register_rows=relabelled_df),
        str(tmp_path),
        MIDYEAR,
    )
    assert_same_rows(rerun_df.drop("given_code"), original_predictions)


def test_predictions_are_null_without_training_data(spark, odd_store):
    predictions_df = collection.suggest_access_codes(
        spark, odd_store, cutoff=datetime(2000, 1, 1, tzinfo=UTC)
    )
    assert set(collect_rows(predictions_df, "predicted_code", "confidence")) == {
        (None, None)
    }


def test_clusters_are_non_empty_with_low_within_cluster_variance(
    spark, store, tmp_path
):
    flags_by_sheet = defaultdict(list)
    for row in run_duckdb_query(store, "field_records").to_pylist():
        if row["access"]:
            access_flags = [
                row["access"] == access_type
                for access_type in ("read-only", "read-write", "write-only")
            ]
            flags_by_sheet[row["workbook_id"], row["sheet"]].append(
                [*access_flags, bool(row["write_effect"] or row["read_effect"])]
            )
    assignments = collect_rows(collection.cluster_blocks(spark, store, str(tmp_path)))
    assert_same_rows(
        [row[:-1] for row in assignments],
        [
            (*sheet_key, *np.mean(rows, axis=0))
            for sheet_key, rows in flags_by_sheet.items()
        ],
    )

    points = np.array([row[2:-1] for row in assignments])
    labels = np.array([row[-1] for row in assignments])
    assert set(labels) == set(range(8))
    assert len({row[2:] for row in assignments}) == len(
        {row[2:-1] for row in assignments}
    )
    within_cluster_sse = sum(
        ((points[labels == n] - points[labels == n].mean(axis=0)) ** 2).sum()
        for n in range(8)
    )
    assert within_cluster_sse < 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    assert dict(
        collect_rows(
            Table(spark, f"{tmp_path}/clusters").read(), "cluster_id", "n_sheets"
        )
    ) == Counter(labels)


def test_assigns_one_cluster_per_distinct_profile_when_fewer_than_k(spark, tmp_path):
    store = write_store(
        tmp_path,
        [
            Workbook(
                1, sheets={"a": UART, "b": UART, "c": UART[:3], "padding": UART[:1]}
            )
        ],
    )
    assert dict(
        collect_rows(collection.cluster_blocks(spark, store), "sheet", "cluster_id")
    ) == {"a": 1, "b": 1, "c": 0}


def test_empty_clusters_are_reseeded(spark):
    points_df = spark.createDataFrame(
        [(x, 0.0, 0.0, 0.0) for x in (0.0, 0.1, 0.5, 1.0)],
        list(clusters.SHARE_FEATURES),
    )
    centroids = clusters.reseed_empty_clusters(points_df, [(0.0,) * 4, (9.0,) * 4], 3)
    assert sorted(centroid[0] for centroid in centroids) == [0.0, 0.5, 1.0]


def test_injected_outlier_ranks_first_and_is_deduplicated(
    spark, sample_store, tmp_path
):
    outlier_rows = [
        ("0x3", "weird{n}, n=0~49", "a", "[40:0]", "41", "W1", "huge"),
        (None, None, "b", "[9:4]", "6", "WOC", "1"),
    ]
    store = write_store(
        tmp_path, [Workbook(1, sheets={"uart": outlier_rows})], on_top_of=sample_store
    )
    ranking = sorted(collection.rank_unusual_registers(spark, store).collect())
    assert [row.place for row in ranking] == list(range(1, len(ranking) + 1))
    assert sum(row.n_copies for row in ranking) == len(
        run_duckdb_query(store, "group_registers")
    )
    assert [row.score for row in ranking] == sorted(
        (row.score for row in ranking), reverse=True
    )
    assert [
        (row.place, row.reg, row.n_copies) for row in ranking if row.workbook_id == 1
    ] == [(1, "weird_0", 50)]
    assert "size: 47" in ranking[0].reasons


def test_outlier_ranking_is_unchanged_by_partitioned_numbering(
    spark, slicing_spark, tmp_path
):
    rows = [
        (hex(n), name, "f" * n, "[0]", str(n % 5 + 1), "RW", "0")
        for n, name in enumerate("abcdefghijkl", 1)
    ]
    store = write_store(
        tmp_path,
        [Workbook(1, sheets={"one": rows[:4], "two": rows[4:8], "three": rows[8:]})],
    )
    assert_same_rows(
        *(
            collection.rank_unusual_registers(session, store)
            for session in (spark, slicing_spark)
        )
    )
