"""Tests for compression-based language identification."""

import pytest

from regatlas.llm import queries
from regatlas.llm.language_id import identify_languages, train_dictionaries
from tests.llm.support import SYLLABLES, documents, prose, with_placeholder_columns
from tests.support.frames import get_physical_plan, collect_rows


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text STRING, lang STRING")


@pytest.fixture(scope="module")
def dictionaries(spark):
    valid_rows = [
        (prose(seed, 80, lang), lang) for lang in SYLLABLES for seed in range(30)
    ]
    mislabelled_duplicates = [(prose(99, 80, "br"), "ka")] * 50
    return train_dictionaries(
        make_labelled_df(
            spark,
            [
                *valid_rows,
                *mislabelled_duplicates,
                (None, "xx"),
                ("12", "yy"),
                ("words", None),
            ],
        )
    )


def test_identifies_unseen_texts_of_any_length_and_case(spark, dictionaries):
    assert set(dictionaries) == set(SYLLABLES)
    rows = [
        (case_fn(prose(500 + n, n, lang)), lang)
        for lang in SYLLABLES
        for n in (8, 60, 60_000)
        for case_fn in (str, str.upper)
    ]
    for row in (
        identify_languages(make_labelled_df(spark, rows), dictionaries)
        .drop("text")
        .collect()
    ):
        assert (row.lang_pred, row.rejected) == (row.lang, False)
        assert 0.9 < row.score <= 1 and row.margin > 0.05


@pytest.mark.parametrize(
    "filler", [f"'{prose(0, 20)}'", "NULL", "id"], ids=["copies", "nulls", "numbers"]
)
def test_duplicate_null_and_numeric_texts_do_not_affect_training_sample(spark, filler):
    distinct_df = make_labelled_df(
        spark, [(prose(seed, 20), "ka") for seed in range(30)]
    )
    filler_df = spark.range(100_000).selectExpr(
        f"string({filler}) AS text", "'ka' AS lang"
    )
    assert (
        train_dictionaries(distinct_df.union(filler_df))
        == train_dictionaries(distinct_df)
        != {}
    )


def test_scores_full_text_and_rejects_even_language_mix(spark, dictionaries):
    identical_dictionaries = {"b": dictionaries["ka"], "a": dictionaries["ka"]}
    tied_df = identify_languages(
        documents(spark, [prose(1, 50)]), identical_dictionaries
    )
    assert collect_rows(tied_df.drop("text")) == [(0, "a", 0.5, 0.0, True)]

    mixed_texts = [
        f"{prose(700, 2000 - n, 'ka')} {prose(701, n, 'br')}"
        for n in range(0, 2001, 100)
    ]
    predictions = collect_rows(
        identify_languages(
            documents(spark, mixed_texts), dictionaries, min_margin=0.05
        ),
        "lang_pred",
        "rejected",
    )
    assert predictions[0] == ("ka", False) and predictions[-3] == ("br", False)
    assert any(rejected for _, rejected in predictions[5:15])


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    result_df = identify_languages(
        documents(spark, [None, "", " 12 ², 😀!"]), dictionaries
    )
    assert set(collect_rows(result_df, "lang_pred", "score", "rejected")) == {
        ("und", 0.0, True)
    }


def test_accepts_text_with_letters_when_fewer_than_two_languages_are_trained(spark):
    docs = documents(spark, ["漢字"])
    for training_rows, expected in (
        ([], ("und", 0.0, False)),
        ([("a", "xx")], ("xx", 1.0, False)),
    ):
        result_df = identify_languages(
            docs, train_dictionaries(make_labelled_df(spark, training_rows))
        )
        assert collect_rows(result_df, "lang_pred", "score", "rejected") == [expected]


def test_handles_edge_case_inputs_without_shuffle(spark, dictionaries):
    docs = with_placeholder_columns(
        documents(spark, [prose(40, 30, "br")] * 3, ids=[None, 1, 1]),
        "score",
        "result",
        "lang",
    )
    result_df = identify_languages(docs, dictionaries)
    assert collect_rows(result_df, "doc_id", "lang_pred", "result", "lang") == [
        (doc_id, "br", "result", "lang") for doc_id in (None, 1, 1)
    ]
    assert "Exchange" not in get_physical_plan(result_df)
    assert identify_languages(documents(spark, []), dictionaries).count() == 0


def test_identifies_held_out_sample_documents(spark, sample_store):
    result_df = queries.document_languages(spark, sample_store).join(
        queries.read_table(spark, sample_store, "documents"), "doc_id"
    )
    held_out = collect_rows(
        result_df.where("held_out"), "lang", "lang_pred", "rejected"
    )
    assert len(held_out) > 20
    assert sum(
        lang == predicted and not rejected for lang, predicted, rejected in held_out
    ) > 0.92 * len(held_out)
