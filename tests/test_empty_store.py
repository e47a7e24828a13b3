"""Tests that jobs with data-dependent control flow handle empty input."""

import pytest

from regatlas.plans import collection, components, files, streams
from tests.support.frames import collect_rows
from tests.support.workbooks import write_store


@pytest.fixture(scope="module")
def empty_store(tmp_path_factory):
    return write_store(tmp_path_factory.mktemp("empty"), [])


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (files.convert_folders_strict, []),
        (components.resume_export, []),
        (collection.block_families, []),
        (collection.flatten_subsystems, []),
        (collection.cluster_blocks, []),
        (collection.access_mix, [("total", None, None, *[0] * 8)]),
        (collection.distinct_name_estimates, [("total", None, 0, 0, 0)]),
        (streams.stream_register_totals, []),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_handles_empty_store(spark, empty_store, query, expected):
    assert collect_rows(query(spark, empty_store)) == expected
