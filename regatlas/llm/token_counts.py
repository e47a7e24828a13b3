"""Count tokens within each partition, using a two-tier lookup for each pre-token.

The first tier is a broadcast hash table with the token counts of frequent pre-tokens. Misses fall back to a
worker-local cache, and only cache misses reach the tokenizer. Pre-tokens are never shuffled.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatlas.llm.frames import deterministic_sample, expand_struct, valid_text
from regatlas.llm.pretokens import (
    KEY_BYTES,
    CachedEncoder,
    HashTable,
    map_text_chunks,
    split_at_offsets,
    pretokenize_texts,
)
from regatlas.llm.tasks import WorkerSingleton, blocks, map_records, map_texts

SAMPLED_TEXT_BYTES = 1 << 14


def build_token_count_table(
    docs: DataFrame,
    tokenizer: str,
    text_col: str = "text",
    sample_size: int = 4_000,
    table_bits: int = 17,
) -> HashTable:
    """Build a hash table of token counts for frequent pre-tokens, with `2 ** table_bits` slots of 25 bytes each.

    Frequencies come from `sample_size` texts of up to `SAMPLED_TEXT_BYTES`, sampled from the whole corpus. The table
    affects only the speed of counting, never the counts, so it can be reused for other corpora.
    """

    def find_most_common(records: Iterator[dict]) -> Iterator[dict]:
        counts = Counter()
        for batch in blocks((record["text"] for record in records), len):
            counts.update(
                word
                for word in pretokenize_texts(batch)[0].words()
                if len(word) <= KEY_BYTES
            )
        yield {"words": [word for word, _ in counts.most_common(1 << table_bits)]}

    texts = docs.select(valid_text(text_col).cast("binary").alias("text"))
    short_texts = texts.select(
        F.when(F.octet_length("text") <= SAMPLED_TEXT_BYTES, F.col("text")).alias(
            "text"
        )
    )
    sample = deterministic_sample(short_texts, sample_size).dropna().coalesce(1)
    most_common = (
        map_records(sample, "words array<binary>", find_most_common)
        .toArrow()["words"]
        .combine_chunks()
        .flatten()
    )
    words = most_common.to_pylist()[::-1]

    pretokens = split_at_offsets(b"".join(words), np.cumsum([0, *map(len, words)]))
    table = HashTable.empty(table_bits, np.uint8)
    encoder = CachedEncoder(tokenizer, cache_bits=1)
    for indices in np.array_split(np.arange(len(words)), 16):
        table.put(pretokens.take(indices), encoder.count(pretokens.take(indices)))
    return table


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    text_col: str = "text",
    frequent: HashTable | None = None,
) -> DataFrame:
    """Add `n_tokens`, the exact token count of each full text under `tokenizer`, without added special tokens.

    `table_hits` is how many of the `n_pretokens` were found in the `frequent` table, by default built from `docs`.
    A null or empty text has zero tokens. Rows are counted independently, including duplicates.
    Texts are never truncated, empty input gives empty output, and output columns overwrite columns of the same name.
    """
    table = frequent or build_token_count_table(docs, tokenizer, text_col)
    broadcast_table = WorkerSingleton(
        docs.sparkSession, HashTable, table.keys, table.values
    )
    cached_encoder = WorkerSingleton(docs.sparkSession, CachedEncoder, tokenizer)

    def count_chunk_tokens(chunks: list[bytes]) -> Iterator[tuple]:
        pretokens, offsets = pretokenize_texts(chunks)
        table_counts, miss_indices = broadcast_table.get().get(pretokens)
        token_counts = table_counts.astype(np.int64)
        token_counts[miss_indices] = cached_encoder.get().count(
            pretokens.take(miss_indices)
        )
        cumulative_tokens = np.concatenate([[0], np.cumsum(token_counts)])[offsets]
        cumulative_hits = offsets - np.searchsorted(miss_indices, offsets)
        return zip(*np.diff([cumulative_tokens, offsets, cumulative_hits]).tolist())

    def count_text_tokens(texts: list[bytes]) -> Iterator[tuple]:
        return (
            tuple(map(sum, zip(*counts)))
            for counts in map_text_chunks(count_chunk_tokens, texts)
        )

    return expand_struct(
        docs,
        map_texts(
            text_col,
            "n_tokens long, n_pretokens long, table_hits long",
            count_text_tokens,
        ),
    )
