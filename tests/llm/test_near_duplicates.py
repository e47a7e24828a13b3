"""Tests for ProbMinHash signatures and near-duplicate clustering."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from regatlas.llm import frames, probminhash, queries, shingle_tiles
from regatlas.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from regatlas.llm.probminhash import (
    WeightedSet,
    probability_jaccard,
    build_weight_matrix,
    compute_signatures,
    similarity_upper_bound,
)
from regatlas.llm.words import splitmix64_mix
from tests.llm.support import (
    documents,
    replace_words,
    connected_component_labels,
    prose,
    with_placeholder_columns,
)
from tests.support.frames import assert_same_rows, collect_rows


def reference_probability_jaccard(x, y):
    return sum(
        1
        / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x.keys() | y.keys())
        for i in x.keys() & y.keys()
    )


def to_weighted_set(weights):
    elements = splitmix64_mix(np.array(list(weights), np.uint64))
    order = np.argsort(elements)
    return WeightedSet(elements[order], np.array(list(weights.values()), float)[order])


def brute_force_clusters(texts):
    def build_shingle_set(text):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
        counts = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        return to_weighted_set(
            {
                hash(shingle) % 2**64: 1 + math.log(count)
                for shingle, count in counts.items()
            }
        )

    sets = list(map(build_shingle_set, texts))
    pairs = combinations(range(len(texts)), 2)
    return connected_component_labels(
        len(texts),
        [
            (a, b)
            for a, b in pairs
            if probability_jaccard(sets[a], sets[b]) >= 0.8 - 1e-9
        ],
    )


@pytest.mark.parametrize("size", [3, 40, 300])
def test_signatures_estimate_probability_jaccard_similarity(size):
    rng = random.Random(size)
    x = {n: rng.lognormvariate(0, 1.5) for n in range(size)}
    y = {
        n: x.get(n, 1) * rng.lognormvariate(0, 1)
        for n in range(size // 3, size + size // 3)
    }
    exact = reference_probability_jaccard(x, y)
    assert probability_jaccard(to_weighted_set(x), to_weighted_set(y)) == pytest.approx(
        exact
    )
    left, right = compute_signatures([to_weighted_set(x), to_weighted_set(y)], 4000)
    assert np.mean(left == right) == pytest.approx(exact, abs=0.03)


def test_signature_is_independent_of_scale_and_batch():
    weights = {n: 1 + n % 7 for n in range(5000)}
    batch = [
        to_weighted_set({}),
        to_weighted_set({1: 1}),
        to_weighted_set({n: 8 * weight for n, weight in weights.items()}),
    ]
    signatures = compute_signatures(batch, 64)
    assert (
        signatures[2] == compute_signatures([to_weighted_set(weights)], 64)[0]
    ).all()
    assert set(signatures[0]) == {0} and set(signatures[1]) == set(batch[1].elements)


@pytest.mark.parametrize("cells", [1 << 22, 200])
def test_upper_bound_never_underestimates_similarity(monkeypatch, cells):
    monkeypatch.setattr(probminhash, "MATRIX_CELLS", cells)
    rng = random.Random(2)
    sets = [
        to_weighted_set({n: rng.choice([1, 1, 5]) for n in rng.sample(range(40), 25)})
        for _ in range(20)
    ]
    weight_matrix = build_weight_matrix(sets)
    overlap = weight_matrix @ (weight_matrix > 0).T
    for a, b in combinations(range(len(sets)), 2):
        assert (
            probability_jaccard(sets[a], sets[b])
            <= similarity_upper_bound(overlap[a, b], overlap[b, a]) + 1e-6
        )


@pytest.mark.parametrize(("block_texts", "max_broadcast_rows"), [(256, 1000), (8, 0)])
def test_clusters_match_brute_force_with_many_pairs_near_threshold(
    spark, monkeypatch, block_texts, max_broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(1)
    texts = [prose(seed, 150) for seed in range(4)]
    for i in range(200):
        texts.append(
            replace_words(
                rng.choice(texts), rng.sample(range(150), rng.randint(0, 5)), i
            )
        )
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    assert 20 < len(set(expected)) < 150

    clusters_df = cluster_near_duplicates(
        documents(spark, texts), similarity=SimilarityConfig(block_texts=block_texts)
    )
    sizes = Counter(expected)
    assert_same_rows(
        clusters_df,
        [(n, label, sizes[label], n == label) for n, label in enumerate(expected)],
    )


def test_prunes_templated_candidates_without_losing_matches(spark, monkeypatch):
    template = prose(0, 120)
    tile_row_counts = []
    assign_tiles = shingle_tiles._deal
    texts = [f"{template} {prose(seed, 18 + seed % 20, 'br')}" for seed in range(300)]
    texts += [
        replace_words(texts[19], [130]),
        *(f"{texts[39]} and {word}" for word in ("more", "less")),
    ]
    monkeypatch.setattr(
        shingle_tiles,
        "_deal",
        lambda members: tile_row_counts.append(assign_tiles(members).count())
        or assign_tiles(members),
    )

    for extra_texts in ([], [template]):
        expected = brute_force_clusters(texts + extra_texts)
        clusters_df = cluster_near_duplicates(
            documents(spark, texts + extra_texts),
            similarity=SimilarityConfig(block_texts=8),
        )
        assert_same_rows(clusters_df.select("doc_id", "class_id"), enumerate(expected))
        assert expected[-3:] == ([39, 39, 0] if extra_texts else [19, 39, 39])
    # Without pruning, comparing all pairs of the 38 blocks of templated texts would take over 11,000 rows.
    assert max(tile_row_counts) < 3_000


def test_threshold_is_inclusive_and_similarity_uses_full_text(spark):
    short_text = " ".join(f"w{n}" for n in range(54))
    long_text = prose(3, 100_000)
    same_prefix = " ".join(long_text.split()[:50_000]) + " " + prose(4, 50_000)
    texts = [
        short_text,
        short_text.rsplit(" ", 10)[0].upper(),
        short_text.split(" ", 11)[-1],
        long_text,
        replace_words(long_text, [5, 99_000]),
        same_prefix,
    ]
    assert collect_rows(
        cluster_near_duplicates(documents(spark, texts)).orderBy("doc_id"), "class_id"
    ) == [(label,) for label in (0, 0, 2, 3, 3, 5)]


def test_keeps_one_row_per_cluster_for_edge_case_inputs(spark):
    text, other_text = prose(0, 100), prose(1, 100)
    rows = [
        *((5, text), (5, text), (None, text), (9, replace_words(text, [50]))),
        *((None, other_text), (None, other_text)),
        *(
            (2, None),
            (1, ""),
            (3, "?"),
            (4, "Two words"),
            (6, "two, words!"),
            (7, "two"),
        ),
    ]
    docs = with_placeholder_columns(
        spark.createDataFrame(rows, "doc_id BIGINT, text STRING"),
        "row",
        "node",
        "id",
        "kept",
    )
    expected = [
        (5, text),
        (None, other_text),
        (1, ""),
        (3, "?"),
        (4, "Two words"),
        (7, "two"),
    ]
    assert_same_rows(
        drop_near_duplicates(docs),
        [(*row, "row", "node", "id", "kept") for row in expected],
    )


def test_unrelated_single_shingle_texts_share_no_bucket(spark, monkeypatch):
    monkeypatch.setattr(shingle_tiles, "spanning_links", None)
    docs = spark.range(3_000).selectExpr("id AS doc_id", "'word' || id AS text")
    assert cluster_near_duplicates(docs).where("kept").count() == 3_000


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_sample_clusters_match_brute_force(spark, sample_store):
    ids, texts = zip(
        *sorted(
            collect_rows(
                queries.read_table(spark, sample_store, "documents"), "doc_id", "text"
            )
        )
    )
    expected = [
        (doc_id, ids[label]) for doc_id, label in zip(ids, brute_force_clusters(texts))
    ]
    assert_same_rows(
        queries.near_duplicate_documents(spark, sample_store).select(
            "doc_id", "class_id"
        ),
        expected,
    )
