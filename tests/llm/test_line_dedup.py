"""Tests for line-level deduplication of repeated chunks."""

import random

from pyspark.sql import functions as F

from regatlas.llm import queries
from regatlas.llm.frames import MAX_BROADCAST_ROWS_KEY
from regatlas.llm.line_dedup import remove_repeated_chunks
from tests.llm.support import documents, prose, with_placeholder_columns
from tests.support.frames import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    setting,
)


def make_lines(first_seed, count):
    return [
        f"{seed} {prose(seed, 8)}" for seed in range(first_seed, first_seed + count)
    ]


def run_line_dedup(spark, *texts):
    result = remove_repeated_chunks(
        documents(spark, ["\n".join(text) for text in texts])
    )
    return [
        text.split("\n") for (text,) in collect_rows(result.orderBy("doc_id"), "text")
    ]


def test_keeps_only_first_occurrence_of_passage(spark):
    passage = make_lines(0, 17)
    unique = [make_lines(100 * n, n) for n in range(1, 7)]
    texts = [
        unique[0] + passage + unique[1],
        passage + unique[2],
        unique[3] + passage,
        unique[4] + passage + unique[5] + passage,
    ]
    assert run_line_dedup(spark, *texts) == [
        texts[0],
        unique[2],
        unique[3],
        unique[4] + unique[5],
    ]


def test_chunk_boundaries_realign_after_shift(spark):
    passage = make_lines(0, 200)
    original, excerpt = run_line_dedup(spark, passage, ["new", *passage[37:151]])
    assert original == passage
    assert excerpt[0] == "new" and len(excerpt) < 15


def test_keeps_isolated_and_short_lines_but_removes_long_passages(spark):
    heading = make_lines(0, 1)
    paragraph = [prose(1, 51)]
    pair = [make_lines(2, 1)[0], "", make_lines(3, 1)[0]]

    def make_doc(prefix):
        return [
            *heading,
            "",
            f"{prefix}1",
            "Yes.",
            "No.",
            f"{prefix}2",
            prose(4, 50),
            f"{prefix}3",
            *paragraph,
            f"{prefix}4",
            *pair,
        ]

    assert run_line_dedup(spark, make_doc("a"), make_doc("b")) == [
        make_doc("a"),
        [*make_doc("b")[:8], "b4"],
    ]


def test_removes_long_line_followed_by_frequent_line_in_one_document(spark):
    paragraph, (footer, a, b, c) = prose(1, 80), make_lines(0, 4)
    texts = [[a, footer], [b, paragraph], [c, paragraph, footer]]
    assert run_line_dedup(spark, *texts) == [*texts[:2], [c, footer]]


def test_removes_entire_passage_when_its_first_document_is_duplicated(spark):
    passages = [
        [prose(1, 80)],
        make_lines(0, 7),
        [f"w{n}" for n in range(60)],
        [prose(2, 20), "", "Yes.", "No."],
    ]
    texts, expected = [], []
    for n, passage in enumerate(passages, 1):
        a, b, c, d = make_lines(100 * n, 4)
        texts += [[a, *passage, b], [a, *passage, b], [c, *passage, d]]
        expected += [[a, *passage, b], [""], [c, d]]
    assert run_line_dedup(spark, *texts) == expected


def test_removes_lines_made_adjacent_by_removal_from_duplicate_document(spark):
    passage = make_lines(0, 7)
    head = prose(10, 30)
    tail = prose(11, 30)
    doc = [head, *passage, tail]
    assert run_line_dedup(spark, passage, doc, doc) == [passage, [head, tail], [""]]


def test_compares_chunk_bytes_on_hash_collision(spark, monkeypatch):
    real_hash = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda *cols: real_hash(*cols) if len(cols) > 1 else F.lit(0).cast("long"),
    )
    assert run_line_dedup(
        spark, make_lines(0, 3), make_lines(10, 3), make_lines(0, 3)
    ) == [make_lines(0, 3), make_lines(10, 3), [""]]


def test_shuffles_texts_only_when_removals_exceed_broadcast_limit(spark):
    docs = documents(
        spark,
        ["\n".join(make_lines(0, 5) + make_lines(n, 2)) for n in (10, 20, 30)],
        ids=[None, 1, 2],
    )
    results = []
    for limit in (1000, 0):
        with setting(
            spark,
            {
                MAX_BROADCAST_ROWS_KEY: str(limit),
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            },
        ):
            deduped_df = remove_repeated_chunks(docs)
            assert ("SortMergeJoin" in get_physical_plan(deduped_df)) == (limit == 0)
            results.append(collect_rows(deduped_df, "doc_id", "text", "removed_lines"))
    assert [removed for *_, removed in results[0]] == [0, 5, 5]
    assert_same_rows(*results)


def test_every_removed_chunk_has_retained_earlier_occurrence(spark):
    rng = random.Random(3)
    line_pool = make_lines(0, 40) + ["", " "]

    def sample_excerpt():
        return line_pool[rng.randrange(42) :][: rng.randrange(15)]

    texts = [[line for _ in range(6) for line in sample_excerpt()] for _ in range(40)]
    result = remove_repeated_chunks(
        documents(spark, ["\n".join(text) for text in texts]).repartition(5)
    )
    retained_text = ""
    for text, row in zip(texts, result.orderBy("doc_id").collect()):
        removed_indices = {
            index
            for chunk in row.removed_chunks
            for index in range(chunk.first, chunk.last + 1)
        }
        assert row.text == "\n".join(
            line for index, line in enumerate(text) if index not in removed_indices
        )
        assert row.removed_lines == len(removed_indices)
        retained_text += f"\n{row.text}\n"
        for first, last in row.removed_chunks:
            assert (
                last > first
                and "\n{}\n".format("\n".join(text[first : last + 1])) in retained_text
            )
    assert retained_text.count("\n") < 0.6 * sum(map(len, texts))


def test_handles_edge_case_inputs(spark):
    passage = "\n".join(make_lines(0, 4))
    long_text = "\n".join(make_lines(10, 20_000))
    rows = [
        (7, None),
        (8, ""),
        (None, passage),
        (None, passage),
        (1, passage),
        (1, passage),
        (1, "x"),
        (2, long_text),
        (3, long_text),
    ]
    docs = with_placeholder_columns(
        spark.createDataFrame(rows, "doc_id BIGINT, text STRING"),
        "document",
        "cuts",
        "removed_lines",
    )
    repeated_rows = [(None, passage, 0), (1, "", 4)] * 2
    expected = [
        (7, None, 0),
        (8, "", 0),
        *repeated_rows,
        (1, "x", 0),
        (2, long_text, 0),
        (3, "", 20_000),
    ]
    assert_same_rows(
        remove_repeated_chunks(docs).select(
            "doc_id", "text", "removed_lines", "document", "cuts"
        ),
        [(*row, "document", "cuts") for row in expected],
    )
    assert remove_repeated_chunks(documents(spark, [])).count() == 0


def test_sample_dedup_preserves_every_distinct_line(spark, sample_store):
    input_df = queries.read_table(spark, sample_store, "documents")
    before, after = (
        [
            line
            for (text,) in collect_rows(docs, "text")
            for line in text.split("\n")
            if line.strip()
        ]
        for docs in (input_df, queries.documents_without_repeats(spark, sample_store))
    )
    assert set(after) == set(before) and len(after) < len(before)
