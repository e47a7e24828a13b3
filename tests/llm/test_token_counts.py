"""Tests that lookup-based token counts match the reference tokenizer library."""

import json

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regatlas.llm import pretokens, queries
from regatlas.llm.pretokens import CachedEncoder, HashTable, read_tokenizer
from regatlas.llm.token_counts import count_tokens, build_token_count_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    prose,
    with_placeholder_columns,
)
from tests.support.frames import assert_same_rows, get_physical_plan, collect_rows

FRAGMENTS = [
    *"   \n\t.,!?'s1aZéΣ<|\x00\x1c\x85\xa0\xa7́  —　あ",
    "'ll",
    "<|endoftext|>",
    "q" * 11,
]


@pytest.fixture(
    scope="module", params=[queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def name(request):
    return request.param


@pytest.fixture(scope="module")
def cramped_encoder(name):
    """Return an encoder whose cache is small enough to force frequent collisions and overflows."""
    return CachedEncoder(read_tokenizer(name), cache_bits=4, cached_ids=500)


def reference_token_counts(name, texts):
    tokenizer = load_reference_tokenizer(name)
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
        | st.text(max_size=10),
        max_size=4,
    )
)
def test_encoding_matches_reference_tokenizer(cramped_encoder, texts):
    actual = [
        ids.tolist()
        for ids in cramped_encoder.encode([text.encode() for text in texts])
    ]
    assert actual == [
        cramped_encoder.tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]


def test_chunked_encoding_matches_reference_tokenizer(cramped_encoder, monkeypatch):
    monkeypatch.setattr(pretokens, "STRETCH_BYTES", 5)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    actual = [
        ids.tolist()
        for ids in cramped_encoder.encode([text.encode() for text in texts])
    ]
    assert actual == [
        cramped_encoder.tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]


def test_counts_are_exact_for_any_lookup_table(spark, name):
    texts = [*EDGE_CASE_TEXTS, prose(0, 300), prose(1, 100_000, "ру")]
    docs = documents(spark, texts)
    definition = read_tokenizer(name)
    hits = []
    for table in (
        HashTable.empty(3, np.uint8),
        build_token_count_table(docs, definition, table_bits=4),
        None,
    ):
        rows = count_tokens(docs, definition, frequent=table).drop("text").collect()
        assert [row.n_tokens for row in rows] == reference_token_counts(name, texts)
        hits.append(sum(row.table_hits for row in rows))
    assert 0 == hits[0] < hits[1] < hits[2]


def test_handles_edge_case_inputs(spark):
    definition = read_tokenizer(queries.COUNTING_TOKENIZER)
    docs = with_placeholder_columns(
        documents(spark, ["a b"] * 3, ids=[None, 1, 1]), "n_tokens", "result"
    )
    assert (
        collect_rows(count_tokens(docs, definition), "n_tokens", "result")
        == [(2, "result")] * 3
    )
    assert count_tokens(documents(spark, []), definition).count() == 0
    # The invalid UTF-8 byte is synthetic test data.
    invalid_utf8_df = count_tokens(
        spark.sql("SELECT CAST(X'61FF' AS STRING) AS text"), definition
    )
    assert [invalid_utf8_df.first().n_tokens] == reference_token_counts(
        queries.COUNTING_TOKENIZER, ["a�"]
    )


def test_rejects_tokenizer_that_does_not_encode_words_independently(tmp_path):
    definition = json.loads(read_tokenizer(queries.PACKING_TOKENIZER))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="word by word"):
        read_tokenizer("prefixed.json", str(tmp_path))


def test_sample_tokens_are_counted_without_shuffle(spark, sample_store):
    ids, texts = zip(
        *collect_rows(
            queries.read_table(spark, sample_store, "documents"), "doc_id", "text"
        )
    )
    expected_counts = reference_token_counts(queries.COUNTING_TOKENIZER, texts)
    counts_df = queries.document_token_counts(spark, sample_store)
    assert_same_rows(
        counts_df,
        [
            (doc_id, len(text.encode()), count, count > 2048)
            for doc_id, text, count in zip(ids, texts, expected_counts)
        ],
    )
    assert "Exchange" not in get_physical_plan(counts_df)
