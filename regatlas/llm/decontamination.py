"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Benchmark questions and answers are tokenized into words and split into non-overlapping patterns of half a window,
so the automaton stores each word once and every window still contains a full pattern. Documents are tokenized the
same way and scanned once, without a shuffle. A match counts if its context extends it to a full window, and is
then mapped back to character offsets in the original text.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import takewhile
from operator import eq

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regatlas.llm.frames import (
    broadcast_if_small,
    fingerprint,
    expand_struct,
    unique_column_name,
    valid_text,
)
from regatlas.llm.tasks import WorkerSingleton, map_texts
from regatlas.llm.words import WORD_PATTERN, split_words
from regatlas.operators.joins import union
from regatlas.storage.scratch import materialize

_SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window: int = 13,
    min_percent: int = 5,
    automaton_bytes: int = 1 << 23,
) -> DataFrame:
    """Flag documents that overlap a benchmark, adding `n_words`, `n_hit`, `spans`, `items` and `contaminated`.

    A window is `window` consecutive words from one of an item's `item_texts`, such as its question or answer.
    A shorter item text forms a single window; one that is null or has no words is ignored. `n_hit` counts the words
    covered by matching windows, and `spans` holds their zero-based, end-exclusive word and character offsets.
    `items` lists the distinct matched keys as sorted strings, with a null key represented by an empty string.

    A document is contaminated if it has a match and at least `min_percent` percent of its words are matched.
    Rows are evaluated independently. Null or empty texts have no words, and long texts are never truncated.
    Empty input returns an empty DataFrame. Output columns overwrite existing columns with the same name.

    The automaton uses about 40 bytes of memory on each worker per benchmark byte. A benchmark larger than
    `automaton_bytes` is split into shards of about that size. Each shard adds a corpus scan; results are unchanged.
    """
    items = benchmark.select(
        valid_text(item_key).alias("item"),
        F.explode(F.array(*map(valid_text, item_texts))).alias("text"),
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length("item") + F.octet_length("text"))).first()[0]
        or 0
    )
    num_shards = max(math.ceil(total_bytes / automaton_bytes), 1)

    def scan(shard: int) -> Column:
        shard_df = items.where(
            F.pmod(F.xxhash64("item", "text"), F.lit(num_shards)) == shard
        )
        matcher = WorkerSingleton(
            docs.sparkSession,
            _BenchmarkMatcher,
            list(map(tuple, shard_df.collect())),
            window,
        )
        schema = f"n_words long, spans {_SPANS_SCHEMA}, items array<string>"
        return map_texts(text, schema, lambda texts: map(matcher.get().scan, texts))

    hits_col = unique_column_name(docs, "found")
    docs = _with_hits(docs, text, hits_col, map(scan, range(1, num_shards))).withColumn(
        hits_col, F.array_append(hits_col, scan(0))
    )
    shard_results = F.col(hits_col)
    merged = F.struct(
        shard_results[0]["n_words"].alias("n_words"),
        _merge_spans(F.flatten(shard_results["spans"])).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(shard_results["items"]))).alias(
            "items"
        ),
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    return (
        expand_struct(docs, merged)
        .drop(hits_col)
        .withColumn("n_hit", n_hit)
        .withColumn("contaminated", contaminated)
    )


def _with_hits(
    docs: DataFrame, text: str, hits_col: str, scans: Iterable[Column]
) -> DataFrame:
    """Add an array of the scan results that matched each text. Only matches are materialized between passes."""
    hash_col = unique_column_name(docs, "content")
    text_hash = fingerprint(valid_text(text))
    results = (
        docs.select(text_hash.alias(hash_col), scan.alias(hits_col)) for scan in scans
    )
    hits = [
        materialize(result.where(F.size(F.col(hits_col)["items"]) > 0))
        for result in results
    ]
    if not hits:
        return docs.withColumn(hits_col, F.array())
    hits_by_text = materialize(
        union(hits).groupBy(hash_col).agg(F.collect_set(hits_col).alias(hits_col))
    )
    joined = docs.join(
        broadcast_if_small(hits_by_text, hits_by_text.count()),
        text_hash == F.col(hash_col),
        "left",
    )
    return joined.drop(hash_col).withColumn(hits_col, F.coalesce(hits_col, F.array()))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently; a gap occurs wherever an end precedes the next start.
    """
    starts = F.sort_array(
        F.transform(spans, lambda span: span.dropFields("end_word", "end"))
    )
    ends = F.sort_array(
        F.transform(spans, lambda span: span.dropFields("first_word", "start"))
    )
    boundaries = F.arrays_zip(
        F.array_prepend(ends, None).alias("left"), starts.alias("right")
    )
    gaps = F.filter(
        boundaries,
        lambda gap: F.coalesce(
            gap["left"]["end_word"] < gap["right"]["first_word"], F.lit(True)
        ),
    )

    def build_span(start: Column, end: Column) -> Column:
        return F.struct(
            start["first_word"], end["end_word"], start["start"], end["end"]
        )

    return F.zip_with(
        F.array_compact(gaps["right"]), F.array_compact(gaps["left"]), build_span
    ).cast(_SPANS_SCHEMA)


class _BenchmarkMatcher:
    """Aho-Corasick matcher that maps each pattern to its occurrences in the benchmark.

    An occurrence stores the item key, the words before and after the pattern, and the number of context words
    required to complete a window.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.automaton = ahocorasick.Automaton()
        for item, text in items:
            words = split_words(text.encode())
            pattern_len = (
                (window + 1) // 2 if len(words) > window else max(len(words), 1)
            )
            context_len = min(window, len(words)) - pattern_len
            for start in range(0, len(words) - pattern_len + 1, pattern_len):
                pattern = _join_padded_words(words[start : start + pattern_len])
                end = start + pattern_len
                if pattern not in self.automaton:
                    self.automaton.add_word(pattern, (pattern_len, []))
                before = b" ".join(words[max(start - context_len, 0) : start])
                after = b" ".join(words[end : end + context_len])
                self.automaton.get(pattern)[1].append(
                    (item, before, after, context_len)
                )
        self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[str]]:
        """Return the text's word count, the spans covered by matching windows, and the matched item keys."""
        words = split_words(text)
        matches = (
            list(self.automaton.iter(_join_padded_words(words)))
            if len(self.automaton)
            else []
        )
        if not matches:
            return len(words), [], []

        word_ends = np.cumsum([len(word) + 1 for word in words])
        is_hit, items = np.zeros(len(words), bool), set()
        for match_end, (pattern_len, positions) in matches:
            end = int(word_ends.searchsorted(match_end)) + 1
            start = end - pattern_len
            for item, before, after, context_len in positions:
                n_before = _common_prefix_length(
                    reversed(words[max(start - context_len, 0) : start]),
                    reversed(before.split()),
                )
                n_after = _common_prefix_length(
                    words[end : end + context_len], after.split()
                )
                if n_before + n_after >= context_len:
                    is_hit[start - n_before : end + n_after] = True
                    items.add(item)
        hit_ranges = (
            np.flatnonzero(np.diff(is_hit, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        positions = np.fromiter(
            (word.span() for word in WORD_PATTERN.finditer(text.decode())),
            (np.int64, 2),
            len(words),
        )
        return (
            len(words),
            [
                (start, end, positions[start, 0], positions[end - 1, 1])
                for start, end in hit_ranges
            ],
            list(items),
        )


def _common_prefix_length(left: Iterable[bytes], right: Iterable[bytes]) -> int:
    return sum(takewhile(bool, map(eq, left, right)))


def _join_padded_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match. Latin-1 maps each byte to one character."""
    return (b" %b " % b" ".join(words)).decode("latin-1")
