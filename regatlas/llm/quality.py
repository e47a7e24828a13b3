"""Score text quality with an additive model over character, word, line and repetition features."""

import re

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatlas.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from regatlas.llm.frames import deterministic_sample, broadcast_if_small, expand_struct
from regatlas.llm.tasks import map_texts
from regatlas.llm.words import hash_shingles, hash_words, split_words

# Each of these features is the fraction of a text's bytes that match the pattern.
BYTE_CLASSES = {
    "upper_case_share": rb"[A-Z]",
    "digit_share": rb"[0-9]",
    "space_share": rb"[ \t]",
    "line_break_share": rb"\n",
    "punctuation_share": rb"[.,;:?'\"()-]",
    "symbol_share": rb"[!#$%&*+/<=>@\[\\\]^_`{|}~]",
    "non_ascii_share": rb"[\x80-\xff]",
}
SENTENCE_ENDS = tuple(mark.encode() for mark in '.?!"。')
FEATURES = (
    *BYTE_CLASSES,
    "words",
    "mean_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "unfinished_line_share",
    "compressed_share",
)

_CLASS_OF_BYTE = np.array(
    [
        [bool(re.match(pattern, bytes([code]))) for code in range(256)]
        for pattern in BYTE_CLASSES.values()
    ],
    float,
)


def extract_text_features(text: bytes) -> list[float]:
    """Compute `FEATURES` over the full text. All features are zero for empty text."""
    byte_fractions = (
        _CLASS_OF_BYTE
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1)
    )
    words = split_words(text)
    lines = list(filter(bytes.strip, text.split(b"\n")))
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_hashes = hash_words(words)
    word_counts = np.unique(word_hashes, return_counts=True)[1]
    trigrams = np.sort(hash_shingles(word_hashes, 3))
    word_totals = (
        word_lengths.sum(),
        np.count_nonzero(word_lengths <= 3),
        len(word_counts),
        word_counts.max(initial=0),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
        np.count_nonzero(trigrams[1:] == trigrams[:-1]),
    )
    duplicate_line_fraction = (len(lines) - len(set(lines))) / max(len(lines), 1)
    unterminated_line_bytes = sum(
        len(line) for line in lines if not line.rstrip().endswith(SENTENCE_ENDS)
    )
    byte_totals = (
        unterminated_line_bytes,
        len(zstandard.compress(text, 1)) if text else 0,
    )
    return [
        *byte_fractions.tolist(),
        len(words),
        *(int(total) / max(len(words), 1) for total in word_totals),
        duplicate_line_fraction,
        *(total / max(len(text), 1) for total in byte_totals),
    ]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 30_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a quality model on at most `max_examples` labelled texts, sampled uniformly from `labels`.

    Features are computed on the executors, so no text is collected to the driver. Any nonzero label is positive
    (good quality). Null keys, null labels and labels with no matching document are ignored. Duplicate rows count
    once, and conflicting labels are both used.
    """
    valid_labels = labels.select(
        F.col(key).alias("id"),
        (F.col(label).cast("int") != 0).cast("double").alias("good"),
    ).dropna()
    sampled_labels = broadcast_if_small(
        deterministic_sample(valid_labels, max_examples), max_examples
    )
    examples = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(
        sampled_labels, "id"
    )
    feature_values = map_texts(
        "text",
        "values array<double>",
        lambda texts: [(extract_text_features(content),) for content in texts],
    )["values"]
    distinct_examples = examples.select(
        "id", "good", feature_values.alias("values")
    ).distinct()
    training_table = (
        distinct_examples.orderBy("id", "good", "values").limit(max_examples).toArrow()
    )
    features = (
        training_table["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, training_table["good"].to_numpy(), boosting)


def score_quality(
    docs: DataFrame, model: AdditiveModel, text: str = "text"
) -> DataFrame:
    """Add a `score` column with the predicted probability that each text is of good quality.

    Rows are scored independently, including those with empty or null text. Long texts are not truncated. Empty
    input returns an empty DataFrame. An existing `score` column is overwritten.
    """

    def score_batch(texts: list[bytes]) -> list[tuple]:
        return [
            (probability,)
            for probability in model.probabilities(
                np.array([extract_text_features(content) for content in texts])
            ).tolist()
        ]

    return expand_struct(docs, map_texts(text, "score double", score_batch))
