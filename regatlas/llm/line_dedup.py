"""Deduplicate passages across a corpus using content-defined chunking over lines.

A line that occurs only once cannot belong to a duplicate chunk, so it ends a run of repeated lines. Within a run,
a chunk starts at each local minimum of a rolling hash over the line hashes (Bjørner, Blass and
Gurevich, 2010). Run boundaries depend on the surrounding lines, so two documents can chunk the same passage
differently. To handle this, the shortest removable windows starting or ending at each line are also matched.
Line contents are shuffled and compared only if their hash is repeated; otherwise only hashes are shuffled.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regatlas.llm.frames import (
    broadcast_if_small,
    expand_struct,
    unique_column_name,
    valid_text,
)
from regatlas.operators.joins import lookup_join, union
from regatlas.storage.scratch import materialize

ROLLING_HASH_LINES = 2


def remove_repeated_chunks(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_lines: int = 2,
    min_bytes: int = 50,
    passage_words: int = 50,
) -> DataFrame:
    """Remove all but the first occurrence of each passage from `text`, adding `removed_chunks` and `removed_lines`.

    A passage consists of whole lines and has either at least `min_lines` non-blank lines and `min_bytes` bytes, or
    more than `passage_words` words. Shorter text, such as a common heading, is kept unless it is a chunk of a longer
    run. A passage is removed only if an earlier occurrence stays intact; if the first occurrence is partly removed
    as part of another passage, the remainder is evaluated separately. Lines that become adjacent after a removal
    form a passage only if they exceed `passage_words`. `removed_chunks` holds the zero-based `first` and `last`
    line of each removed span; neighbouring spans can overlap.

    Occurrences are ordered by `key` (nulls first), then by position in the text. Rows with the same key and text are
    treated as one document and get the same edits. All rows are returned: null and empty texts are unchanged, and
    a text with all its lines removed becomes an empty string. Long texts are never truncated.
    Empty input returns an empty DataFrame. Output columns overwrite existing columns with the same name.
    """
    doc_key = F.struct(
        F.col(key).alias("id"), F.xxhash64(valid_text(text)).alias("version")
    )
    lines = F.split(valid_text(text), "\n")
    texts = docs.select(doc_key.alias("document"), valid_text(text).alias("text"))

    repeated_lines = _filter_repeated_hashes(materialize(_hash_lines(texts)))
    runs = _load_run_lines(
        texts,
        materialize(
            _split_into_chunks(repeated_lines, min_lines, min_bytes, passage_words)
        ),
    )
    removals = materialize(
        _find_spans_to_remove(runs, min_lines, min_bytes, passage_words)
    )

    doc_key_col = unique_column_name(docs, "document")
    removals_col = unique_column_name(docs, "cuts")
    removals_by_doc = _collect_chunks_by(removals, "document").toDF(
        doc_key_col, removals_col
    )
    joined = docs.join(
        broadcast_if_small(removals_by_doc, removals.count()),
        doc_key == F.col(doc_key_col),
        "left",
    )
    chunks = F.coalesce(F.col(removals_col), F.array())
    result = F.struct(
        F.when(F.isnull(removals_col), F.col(text))
        .otherwise(F.array_join(_mask_chunk_lines(lines, chunks), "\n"))
        .alias(text),
        chunks.alias("removed_chunks"),
        F.size(
            F.filter(_build_removal_mask(chunks), lambda is_removed: is_removed)
        ).alias("removed_lines"),
    )
    return expand_struct(joined, result).drop(doc_key_col, removals_col)


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its `line` number, `rank` among non-blank lines, `hash` and size."""

    def build_line_info(line: Column, index: Column) -> Column:
        return F.when(
            line.rlike(r"\S"),
            F.struct(
                index.alias("line"),
                F.xxhash64(line).alias("hash"),
                *_line_size_columns(line)
            ),
        )

    line_info = F.array_compact(F.transform(F.split("text", "\n"), build_line_info))
    ranked = texts.select("document", F.posexplode(line_info).alias("rank", "about"))
    return ranked.select("document", "rank", "about.*")


def _line_size_columns(line: Column) -> tuple[Column, Column]:
    word_count = (
        F.octet_length(F.trim(line)) - F.octet_length(F.replace(line, F.lit(" "))) + 1
    )
    return F.octet_length(line).alias("bytes"), word_count.alias("words")


def _filter_repeated_hashes(df: DataFrame) -> DataFrame:
    """Keep rows whose `hash` occurs at two or more positions. Partial aggregation emits one row per hash per task."""
    position_hash = F.xxhash64("document", "line")
    repeated_hashes = (
        df.groupBy("hash")
        .agg((F.min(position_hash) != F.max(position_hash)).alias("repeats"))
        .where("repeats")
    )
    return lookup_join(df, repeated_hashes.select("hash"), "hash", "left_semi")


def _split_into_chunks(
    lines: DataFrame, min_lines: int, min_bytes: int, passage_words: int
) -> DataFrame:
    """Chunk runs of adjacent lines in a single shuffle by document, returning `(document, first, last, chunks)`."""
    lines = lines.repartition("document").distinct()
    runs = lines.withColumn(
        "run",
        F.col("rank")
        - F.row_number().over(Window.partitionBy("document").orderBy("rank")),
    )
    run_window = Window.partitionBy("document", "run")
    ordered_window = run_window.orderBy("rank")

    rotated_hashes = (
        _rotate_left(F.lag("hash", lag, 0).over(ordered_window), lag)
        for lag in range(ROLLING_HASH_LINES)
    )
    is_multi_line = (F.count("*").over(run_window) >= min_lines) & (
        F.sum("bytes").over(run_window) >= min_bytes
    )
    eligible_runs = runs.withColumns(
        {
            "rolling": reduce(
                lambda left, right: left.bitwiseXOR(right), rotated_hashes
            ),
            "room": F.least(
                F.col("rank") - F.min("rank").over(run_window),
                F.max("rank").over(run_window) - F.col("rank") + 1,
            ),
            "counts": is_multi_line | (F.sum("words").over(run_window) > passage_words),
        }
    ).where("counts")

    # Strict local minima are more than `radius` lines apart, which enforces the minimum chunk length.
    radius = max(min_lines - 1, 1)
    neighbour_min = F.least(
        *(
            F.min("rolling").over(ordered_window.rowsBetween(*frame))
            for frame in ((-radius, -1), (1, radius))
        )
    )
    is_chunk_start = (F.row_number().over(ordered_window) == 1) | (
        (F.col("rolling") < neighbour_min) & (F.col("room") >= min_lines)
    )
    with_starts = eligible_runs.withColumn(
        "first", F.when(is_chunk_start, F.col("line"))
    )
    return (
        with_starts.withColumn(
            "first",
            F.max("first").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("document", "run", "first")
        .agg(F.max("line").alias("last"))
        .groupBy("document", "run")
        .agg(F.min("first"), F.max("last"), F.collect_list(F.struct("first", "last")))
        .drop("run")
        .toDF("document", "first", "last", "chunks")
    )


def _load_run_lines(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return runs as `(document, start, chunks, lines)`. Lines share a `token` only if they are byte-identical."""
    runs_by_doc = broadcast_if_small(_collect_chunks_by(runs, "document"), runs.count())
    doc_lines = texts.join(runs_by_doc, "document").select(
        "document", "chunks", F.split("text", "\n").alias("lines")
    )

    def slice_runs(lines: Column) -> Column:
        return F.transform(
            "chunks",
            lambda run: F.struct(
                run["first"].alias("start"), _slice_chunk(lines, run).alias("run")
            ),
        )

    run_lines = doc_lines.select(
        "document", F.inline(_evaluate_once(F.col("lines"), slice_runs))
    )
    contents = materialize(
        run_lines.select(
            "document", "start", F.posexplode("run").alias("offset", "content")
        )
    )
    tokens = materialize(
        contents.select("content")
        .distinct()
        .withColumn("token", F.monotonically_increasing_id())
    )

    content = F.col("content")
    line_number = F.col("start") + F.col("offset")
    line = F.struct(
        line_number.alias("line"),
        "token",
        content.rlike(r"\S").alias("filled"),
        *_line_size_columns(content)
    )
    return (
        lookup_join(contents, tokens.hint("merge"), "content")
        .select("document", "start", line.alias("line"))
        .groupBy("document", "start")
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))
        .join(
            runs.select("document", F.col("first").alias("start"), "chunks"),
            ["document", "start"],
        )
    )


def _find_spans_to_remove(
    runs: DataFrame, min_lines: int, min_bytes: int, passage_words: int
) -> DataFrame:
    """Return the `(document, start, first, last)` spans to remove so that no chunk or window occurs twice.

    Each iteration removes at least the earliest duplicate, because its first occurrence precedes all other duplicates.
    """
    removals = []
    while True:
        runs = materialize(runs)
        duplicates = materialize(
            _find_duplicate_spans(
                materialize(_spans(runs, min_lines, min_bytes, passage_words))
            )
        )
        removals.append(
            materialize(
                _drop_nested_spans(
                    _merge_overlapping_duplicates(_filter_stable_duplicates(duplicates))
                )
            )
        )
        if removals[-1].isEmpty():
            return _drop_nested_spans(union(removals))
        removals_by_run = _collect_chunks_by(
            removals[-1], "document", "start"
        ).withColumnRenamed("chunks", "cuts")
        masked_lines = _mask_chunk_lines(
            F.col("lines"), F.coalesce("cuts", F.array()), F.col("start")
        )
        runs = (
            runs.join(removals_by_run, ["document", "start"], "left")
            .withColumn("lines", masked_lines)
            .drop("cuts")
        )


def _spans(
    runs: DataFrame, min_lines: int, min_bytes: int, passage_words: int
) -> DataFrame:
    """Return each run's chunks and windows as `(document, start, first, last, tokens)`.

    Lines that have already been removed must be null in `runs`.
    """

    def find_candidates(non_blank_lines: Column) -> Column:
        passages = _minimal_windows(
            non_blank_lines,
            passage_words + 1,
            lambda size: size["words"] > passage_words,
        )
        multi_line = _minimal_windows(
            non_blank_lines,
            max(min_lines, min_bytes),
            lambda size: (size["lines"] >= min_lines) & (size["bytes"] >= min_bytes),
        )
        return F.concat(
            passages,
            F.filter(
                F.concat("chunks", multi_line),
                lambda span: ~F.exists(get_lines(span), F.isnull),
            ),
        )

    def get_lines(span: Column) -> Column:
        return _slice_chunk(F.col("lines"), span, F.col("start"))

    def add_tokens(span: Column) -> Column:
        return span.withField(
            "tokens", F.array_join(get_lines(span)["token"].cast("array<string>"), " ")
        )

    spans = _evaluate_once(
        F.filter("lines", lambda line: line["filled"]), find_candidates
    )
    return runs.select("document", "start", F.inline(F.transform(spans, add_tokens)))


def _minimal_windows(
    lines: Column, max_lines: int, is_long_enough: Callable[[Column], Column]
) -> Column:
    """Return the shortest `(first, last)` windows that start or end at each line and satisfy `is_long_enough`.

    The predicate receives a window's `lines`, `bytes` and `words` totals. Together, the windows cover any qualifying
    range regardless of the surrounding lines. `max_lines` is an upper bound on the lines a window can need.
    """
    initial_size = F.struct(
        *(F.lit(0).alias(name) for name in ("line", "lines", "bytes", "words"))
    )

    def extend_window(acc: Column, line: Column) -> Column:
        sums = ((acc[name] + line[name]).alias(name) for name in ("bytes", "words"))
        extended = F.struct(
            line["line"].alias("line"), (acc["lines"] + 1).alias("lines"), *sums
        )
        return F.when((acc["lines"] > 0) & is_long_enough(acc), acc).otherwise(extended)

    def find_boundary(ordered_lines: Column) -> Column:
        return F.aggregate(
            ordered_lines,
            initial_size,
            extend_window,
            lambda acc: F.when(is_long_enough(acc), acc["line"]),
        )

    # Pack the bounds into a long: array_distinct hashes numbers but compares structs pairwise.
    def pack(first: Column, last: Column) -> Column:
        return F.shiftleft(first.cast("long"), 32) + last

    def unpack(packed: Column) -> Column:
        return F.struct(
            F.shiftright(packed, 32).cast("int").alias("first"),
            (packed % 2**32).cast("int").alias("last"),
        )

    def build_windows(line: Column, index: Column) -> Column:
        max_length = F.lit(max(max_lines, 1))
        lookback = F.least(index + 1, max_length)
        after = F.slice(lines, index + 1, max_length)
        before = F.reverse(F.slice(lines, index + 2 - lookback, lookback))
        return F.array(
            pack(line["line"], find_boundary(after)),
            pack(find_boundary(before), line["line"]),
        )

    return F.transform(
        F.array_compact(F.array_distinct(F.flatten(F.transform(lines, build_windows)))),
        unpack,
    )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return spans that are byte-identical to an earlier span, with the first occurrence in the `twin` column."""
    occurrences = spans.groupBy("tokens").agg(
        F.min(F.struct("document", "first", "last")).alias("twin"),
        F.count("*").alias("places"),
    )
    matched = lookup_join(
        spans.hint("merge"), occurrences.where("places > 1").drop("places"), "tokens"
    ).drop("tokens")
    return matched.where("twin.document != document OR twin.last < first")


def _filter_stable_duplicates(duplicates: DataFrame) -> DataFrame:
    """Keep duplicates whose first occurrence does not overlap any duplicate.

    The rest are deferred to a later iteration, since their first occurrence may be partly removed.
    """
    exploded_line = F.explode(F.sequence("first", "last")).alias("line")
    duplicate_lines = duplicates.select("document", exploded_line).distinct()
    original_lines = (
        duplicates.select("twin")
        .distinct()
        .select("twin", "twin.*")
        .select("twin", "document", exploded_line)
    )
    unstable_originals = (
        original_lines.join(
            duplicate_lines.hint("merge"), ["document", "line"], "left_semi"
        )
        .select("twin")
        .distinct()
    )
    return lookup_join(duplicates, unstable_originals, "twin", "left_anti")


def _merge_overlapping_duplicates(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping duplicates that have the same source document and line offset from their first occurrence."""
    group_keys = ("document", "start", "source", "shift")
    with_offsets = duplicates.withColumns(
        {
            "source": F.col("twin.document"),
            "shift": F.col("first") - F.col("twin.first"),
        }
    )
    window = Window.partitionBy(*group_keys).orderBy("first")
    overlaps_previous = F.col("first") <= F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_offsets.repartition("document")
        .withColumn("begin", F.when(overlaps_previous, None).otherwise(F.col("first")))
        .withColumn("first", F.max("begin").over(window))
        .groupBy(*group_keys, "first")
        .agg(F.max("last").alias("last"))
        .drop("source", "shift")
    )


def _drop_nested_spans(spans: DataFrame) -> DataFrame:
    """Drop spans that are fully contained in another span."""
    preceding = (
        Window.partitionBy("document")
        .orderBy("first", F.desc("last"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = spans.withColumn("reached", F.max("last").over(preceding))
    return with_max_end.where("reached IS NULL OR reached < last").drop("reached")


def _collect_chunks_by(chunks: DataFrame, *keys: str) -> DataFrame:
    return chunks.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("chunks")
    )


def _mask_chunk_lines(lines: Column, chunks: Column, start: Column | int = 0) -> Column:
    """Replace lines covered by the sorted `chunks` with null. Lines are numbered from `start`."""
    return F.zip_with(
        lines,
        _build_removal_mask(chunks, start),
        lambda line, is_removed: F.when(is_removed, None).otherwise(line),
    )


def _build_removal_mask(chunks: Column, start: Column | int = 0) -> Column:
    """Return a boolean array marking the lines covered by the sorted `chunks`, from `start` to the last chunk's end."""

    def build_chunk_mask(chunk: Column, index: Column) -> Column:
        prev_end = F.coalesce(F.get(chunks, index - 1)["last"] + 1, F.lit(start))
        gap = F.greatest(chunk["first"] - prev_end, F.lit(0))
        return F.concat(
            F.array_repeat(F.lit(False), gap),
            F.array_repeat(F.lit(True), chunk["last"] + 1 - prev_end - gap),
        )

    return F.flatten(F.transform(chunks, build_chunk_mask))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if it is referenced inside a higher-order function."""
    return F.transform(F.array(value), func)[0]


def _slice_chunk(lines: Column, chunk: Column, start: Column | int = 0) -> Column:
    return F.slice(lines, chunk["first"] - start + 1, _line_count(chunk))


def _line_count(chunk: Column) -> Column:
    return chunk["last"] - chunk["first"] + 1


def _rotate_left(value: Column, num_bits: int) -> Column:
    return F.shiftleft(value, num_bits).bitwiseOR(
        F.shiftrightunsigned(value, 64 - num_bits)
    )
