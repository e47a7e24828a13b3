"""Tests for the additive model and document quality scoring."""

import os
from pathlib import Path

import numpy as np
import pytest

from regatlas.llm import queries
from regatlas.llm.additive_model import BoostingConfig, fit_additive_model
from regatlas.llm.quality import (
    FEATURES,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from tests.llm.support import documents, prose, with_placeholder_columns
from tests.support.frames import get_physical_plan, collect_rows


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, quality INT")


def held_out_accuracy(label_fn, config):
    train, test = np.random.default_rng(0).normal(size=(2, 3000, 5))
    model = fit_additive_model(train, label_fn(train).astype(float), config)
    return np.mean((model.probabilities(test) > 0.5) == label_fn(test)), model


def test_main_effects_learn_non_monotonic_function():
    accuracy, model = held_out_accuracy(
        lambda features: np.abs(features[:, 2]) < 0.7, BoostingConfig(pairs=0)
    )
    assert accuracy > 0.97
    assert max(model.tables, key=lambda term: np.ptp(model.tables[term])) == (2,)


def test_learning_interaction_requires_pairwise_term():
    def has_opposite_signs(features):
        return (features[:, 1] > 0) != (features[:, 3] > 0)

    assert held_out_accuracy(has_opposite_signs, BoostingConfig(pairs=0))[0] < 0.6
    accuracy, model = held_out_accuracy(has_opposite_signs, BoostingConfig(pairs=1))
    assert accuracy > 0.95 and (1, 3) in model.tables


def test_features_match_hand_computed_values():
    actual = dict(zip(FEATURES, extract_text_features(b"Go go go go!\nfour 2\nfour 2")))
    assert actual == pytest.approx(
        {
            **{
                "upper_case_share": 1 / 26,
                "digit_share": 2 / 26,
                "space_share": 5 / 26,
                "line_break_share": 2 / 26,
            },
            **{
                "punctuation_share": 0,
                "symbol_share": 1 / 26,
                "non_ascii_share": 0,
                "words": 8,
            },
            **{
                "mean_word_bytes": 18 / 8,
                "short_word_share": 6 / 8,
                "distinct_word_share": 3 / 8,
            },
            **{
                "top_word_share": 4 / 8,
                "stutter_share": 3 / 8,
                "repeated_trigram_share": 1 / 8,
            },
            # The text is too short to compress, and framing adds nine bytes of overhead.
            **{
                "repeated_line_share": 1 / 3,
                "unfinished_line_share": 12 / 26,
                "compressed_share": 35 / 26,
            },
        }
    )
    assert not any(extract_text_features(b""))


def test_junk_after_clean_prefix_lowers_score(spark):
    # The junk text is synthetic test data.
    def make_junk_text(seed, num_words):
        return prose(seed, num_words).replace(" ", "### ")

    texts = [(prose if n % 2 else make_junk_text)(n, 40 + n) for n in range(200)]
    model = train_quality_model(
        documents(spark, texts),
        make_labels_df(spark, [(n, n % 2) for n in range(200)]),
        max_examples=150,
    )
    held_out_df = documents(
        spark, [prose(900, 100), f"{prose(900, 100)} {make_junk_text(901, 200_000)}"]
    )
    (clean_score,), (junk_score,) = collect_rows(
        score_quality(held_out_df, model), "score"
    )
    assert clean_score > 0.8 and junk_score < 0.2


def test_handles_edge_case_inputs(spark):
    docs = with_placeholder_columns(
        documents(spark, [None, "", "a", "a", "b"], ids=[0, None, 1, 1, 2]),
        "score",
        "good",
        "id",
        "result",
    )
    untrained_scores_df = score_quality(
        docs,
        train_quality_model(
            docs, make_labels_df(spark, [(None, 1), (0, None), (77, 1)])
        ),
    )
    assert collect_rows(untrained_scores_df, "score", "result") == [(0.5, "result")] * 5
    assert "Exchange" not in get_physical_plan(untrained_scores_df)

    single_class_model = train_quality_model(
        docs,
        with_placeholder_columns(
            make_labels_df(spark, [(0, 1), (1, 1), (1, 1)]), "text"
        ),
    )
    assert all(
        0.5 < score < 1
        for (score,) in collect_rows(score_quality(docs, single_class_model), "score")
    )
    assert score_quality(documents(spark, []), single_class_model).count() == 0


def test_held_out_sample_predictions_match_labels(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
    scored_df = queries.document_quality(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    predictions = collect_rows(scored_df.where("held_out"), "quality", "predicted")
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for label, predicted in predictions
                    if label == quality
                ]
            )
            > 0.85
        )
