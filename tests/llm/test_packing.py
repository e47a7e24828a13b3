"""Tests for splitting examples into pieces and packing them into sequences."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regatlas.llm import queries
from regatlas.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    conversations_to_examples,
    tokenize_and_split,
    documents_to_examples,
    bin_pack_sequences,
    estimate_max_pieces,
    pack_pieces,
)
from regatlas.llm.pretokens import read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    prose,
    with_placeholder_columns,
)
from tests.support.frames import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encode():
    tokenizer = load_reference_tokenizer(queries.PACKING_TOKENIZER)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def assert_valid_sequences(pieces, limits):
    """Assert that every sequence is contiguous and within all limits, and return the token utilization."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        assert sum(piece.length for piece in sequence_pieces) <= limits.tokens
        assert sum(piece.loss_tokens for piece in sequence_pieces) <= limits.loss_tokens
        assert len(sequence_pieces) <= limits.segments
    return sum(piece.length for piece in pieces) / len(sequences) / limits.tokens


def test_sample_packs_efficiently_with_each_token_in_one_piece(
    spark, sample_store, encode
):
    pieces = queries.packed_documents(spark, sample_store).orderBy("start").collect()
    assert assert_valid_sequences(pieces, queries.SEQUENCE_LIMITS) > 0.96
    token_ids = {
        doc_id: encode(text)
        for doc_id, text in collect_rows(
            queries.read_table(spark, sample_store, "documents"), "doc_id", "text"
        )
    }
    covered = dict.fromkeys(token_ids, 0)
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            covered[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        covered[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                token_ids[piece.doc_id][piece.start : covered[piece.doc_id]], "<u4"
            )
        )
    assert covered == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}


def test_edge_case_texts_match_reference_tokenizer(spark, definition, encode):
    texts = [*EDGE_CASE_TEXTS, prose(0, 100_000)]
    examples = documents_to_examples(documents(spark, texts))
    actual = defaultdict(list)
    pieces = tokenize_and_split(examples, definition).orderBy("start").collect()
    for piece in pieces:
        actual[piece.example_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert actual == dict(enumerate(map(encode, texts)))
    assert len(pieces) <= estimate_max_pieces(examples)


def test_conversations_respect_all_limits_and_round_trip(spark, definition, encode):
    # The chat turns are synthetic test data.
    roles = ("user", "assistant", None, "assistant")
    turns = [
        (n, turn, roles[turn], prose(4 * n + turn, n * (turn + 1) % 11))
        for n in range(80)
        for turn in range(n % 4 + 1)
    ]
    turns_df = spark.createDataFrame(
        turns[::-1] + turns[:9], "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )
    limits = SequenceLimits(tokens=96, segments=4, loss_tokens=30)
    packed_df = pack_pieces(
        tokenize_and_split(conversations_to_examples(turns_df), definition, limits),
        limits,
        pool_pieces=50,
    )
    pieces = packed_df.orderBy("start").collect()
    assert_valid_sequences(pieces, limits)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert piece.offset in sequence.offsets
        tokens = list(
            zip(np.frombuffer(sequence.ids, "<u4").tolist(), sequence.loss_mask)
        )
        actual[piece.example_id.conv_id] += tokens[
            piece.offset : piece.offset + piece.length
        ]
    for conv_id, _, role, text in turns:
        expected[conv_id] += [(token, role == "assistant") for token in encode(text)]
    assert actual == expected


def test_turns_with_null_conv_id_become_separate_examples(spark):
    # The chat turns are synthetic test data.
    turns = [
        (None, 0, "user", "a"),
        (None, 1, "assistant", None),
        (1, 0, "user", "c"),
        (1, None, "user", "d"),
    ]
    examples = conversations_to_examples(
        spark.createDataFrame(
            turns, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
        )
    )
    actual = examples.selectExpr("example_id.*", "array_join(turns.text, '+')")
    assert_same_rows(actual, [(None, 0, "a"), (None, 1, ""), (1, 0, "d+c")])


def test_skewed_conversation_is_split_into_multiple_examples(slicing_spark):
    # The chat turns are synthetic test data.
    turns = slicing_spark.range(90).selectExpr(
        "if(id < 30, 0, id) AS conv_id",
        "id DIV 20 AS turn",
        "'user' AS role",
        "lpad(id, 2, '0') AS text",
    )
    examples = (
        conversations_to_examples(turns, max_turns=8)
        .where("example_id.conv_id = 0")
        .orderBy("example_id")
    )
    texts = [f"{n:02}" for n in range(30)]
    assert collect_rows(examples.select("turns.text")) == [
        (texts[start : start + 8],) for start in (0, 8, 16, 24)
    ]


def test_bin_packing_pairs_pieces_with_complementary_demands():
    # Packing by token count alone would pair the first two pieces, leaving the two with many loss tokens in one sequence each.
    demands = np.array([(50, 1, 5), (50, 1, 5), (45, 1, 45), (45, 1, 45)])
    assert list(bin_pack_sequences(demands, np.array([100, 8, 50]))) == [[2, 0], [3, 1]]
    with pytest.raises(ValueError, match="exceeds"):
        list(bin_pack_sequences(demands, np.array([100, 8, 40])))


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(1, 12), st.just(1), st.integers(0, 6)),
        min_size=1,
        max_size=30,
    )
)
def test_sequence_closes_only_when_no_remaining_piece_fits(demands):
    demands = np.array(demands)
    capacity = np.array([12, 3, 6])
    pending = list(range(len(demands)))
    for piece_indices in bin_pack_sequences(demands, capacity):
        for index in piece_indices:
            pending.remove(index)
        remaining_capacity = capacity - demands[piece_indices].sum(axis=0)
        assert (remaining_capacity >= 0).all() and not (
            demands[pending] <= remaining_capacity
        ).all(axis=1).any()
    assert not pending


def test_handles_edge_case_inputs(spark, definition):
    docs = documents(spark, ["same"] * 70 + [None] * 30, ids=[1] * 70 + [None] * 30)
    pieces = tokenize_and_split(
        documents_to_examples(with_placeholder_columns(docs, "turns", "example_id")),
        definition,
    )
    packed_df = pack_pieces(
        with_placeholder_columns(pieces, "pool", "offset"), pool_pieces=20
    )
    rows = packed_df.collect()
    assert_valid_sequences(rows, SequenceLimits())
    assert [row.pool for row in rows] == ["pool"] * 100
    assert_same_rows(
        pack_pieces(
            with_placeholder_columns(pieces, "pool", "offset").repartition(7),
            pool_pieces=20,
        ),
        packed_df,
    )
    assert queries.pack_documents(documents(spark, []), with_ids=True).count() == 0
