"""Tests for the five-stage pipeline from documents to packed sequences."""

import numpy as np
import pytest

import corpus_pipeline
from regatlas.llm import queries
from regatlas.storage.scratch import materialize
from tests.llm.support import (
    replace_words,
    load_reference_tokenizer,
    prose,
    with_placeholder_columns,
)
from tests.support.frames import collect_rows
from tests.support.stops import InjectedFailure, stop_before_commit

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
CONFLICTING_COLUMNS = (
    "document",
    "score",
    "rejected",
    "removed_lines",
    "row",
    "kept",
    "contaminated",
    "spans",
    "ids",
    "offset",
)

QUESTION = prose(900, 30)
FOOTER = "\n".join(prose(seed, 9) for seed in (901, 902, 903))
CLEAN_DOCS = {
    n: (prose(n, 45, lang), lang) for n in range(30) for lang in [("ka", "br")[n % 2]]
}
# Each of these documents targets one pipeline stage.
DEFECTIVE_DOCS = {
    100: (None, "ka"),
    101: ("12 34", None),
    110: (f"{prose(110, 45)}\n{FOOTER}", "ka"),
    111: (f"{prose(111, 45)}\n{FOOTER}", None),
    112: (FOOTER, "ka"),
    120: CLEAN_DOCS[2],
    121: (replace_words(CLEAN_DOCS[4][0], [44]), "ka"),
    130: (f"{prose(130, 45)} {QUESTION.upper()}", "ka"),
    140: (prose(140, 20_000), "ka"),
    None: (prose(150, 45), "ka"),
}


def documents(spark, records):
    rows = [
        (doc_id, text, lang, None, text and len(text))
        for doc_id, (text, lang) in records
    ]
    return with_placeholder_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), *CONFLICTING_COLUMNS
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(
        spark, [*CLEAN_DOCS.items(), *DEFECTIVE_DOCS.items(), (6, CLEAN_DOCS[6])]
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id BIGINT, text STRING").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_only_its_target_documents(spark, folder):
    docs, dropped_ids = queries.read_table(spark, folder, "documents"), {}
    for name, run_stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(run_stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        assert set(collect_rows(output_df, *CONFLICTING_COLUMNS)) == {
            CONFLICTING_COLUMNS
        }
        dropped_ids[name] = sorted(
            doc_id
            for (doc_id,) in collect_rows(
                docs.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        )
        docs = output_df
    assert dropped_ids == {
        "language_id": [100, 101],
        "line_dedup": [112],
        "near_dedup": [6, 120, 121],
        "decontamination": [130],
    }
    assert collect_rows(docs.where("doc_id = 111"), "text", "n_chars") == [
        (prose(111, 45), len(prose(111, 45)))
    ]


def test_packed_token_ids_decode_to_retained_texts(spark, folder):
    token_ids = {}
    for piece in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        token_ids.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = load_reference_tokenizer(queries.PACKING_TOKENIZER)
    expected = {
        n: (CLEAN_DOCS | DEFECTIVE_DOCS)[n][0] for n in (*CLEAN_DOCS, 110, 140, None)
    } | {111: prose(111, 45)}
    assert {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in token_ids.items()
    } == expected


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    input_counts = []

    def counting_stage(spark, docs, sf_dir):
        input_counts.append(docs.count())
        return docs.where(f"doc_id >= {10 * len(input_counts)}")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", counting_stage), ("second", counting_stage)],
    )
    with pytest.raises(InjectedFailure), stop_before_commit("second"):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    assert corpus_pipeline.run(spark, folder, str(tmp_path)).count() == 9
    assert input_counts == [41, 29, 29]


@pytest.mark.parametrize(
    ("name", "blank_rows"),
    [
        ("language_id", 0),
        ("line_dedup", 3),
        ("near_dedup", 1),
        ("decontamination", 3),
        ("packing", 3),
    ],
)
def test_each_stage_handles_empty_input_and_blank_rows(spark, folder, name, blank_rows):
    run_stage = dict(corpus_pipeline.STAGES)[name]
    assert run_stage(spark, documents(spark, []), folder).collect() == []
    blank_df = spark.createDataFrame(
        [(None,) * 5, (None,) * 5, (1, "", "", "", 0)], DOCUMENT_SCHEMA
    )
    assert len(run_stage(spark, blank_df, folder).collect()) == blank_rows
