"""Pack examples into training sequences, subject to limits on tokens, segments and loss tokens.

Uses vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011): the current
sequence takes the piece whose demand vector best aligns with its remaining capacity. Pieces are hash-partitioned
into pools of a few thousand, which are packed independently in parallel.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regatlas.llm.frames import unique_column_name, valid_text
from regatlas.llm.pretokens import CachedEncoder
from regatlas.llm.tasks import (
    WorkerSingleton,
    blocks,
    map_groups,
    map_records,
    iter_batches,
)
from regatlas.operators.lanes import split_by_skew, total

PIECES_PER_POOL = 8192

_PIECE_SCHEMA = "start long, length long, loss_tokens long, example_tokens long, ids binary, loss_mask binary"
_PIECE_KEY_COLUMNS = (
    "example_id",
    "start",
    "length",
    "loss_tokens",
    "example_tokens",
    "ids_crc32",
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 32
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError(f"every limit must be positive: {self}")


def documents_to_examples(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Convert each row to a single-turn `(example_id, turns)` example that contributes to the loss.

    Null text is treated as empty.
    """
    turn = F.struct(valid_text(text).alias("text"), F.lit(True).alias("bears_loss"))
    return docs.select(F.col(key).alias("example_id"), F.array(turn).alias("turns"))


def conversations_to_examples(
    turns: DataFrame, loss_roles: Sequence[str] = ("assistant",), max_turns: int = 1024
) -> DataFrame:
    """Group `(conv_id, turn, role, text)` rows into one example per conversation.

    Only turns from `loss_roles` contribute to the loss. `example_id` is a struct of `conv_id` and a zero-based
    `part`. A new part starts every `max_turns` turns, since more turns would overflow a sequence of that many tokens
    anyway. Duplicate rows are dropped. Null turn numbers sort first, and ties are broken by text. Each row with a
    null `conv_id` becomes its own part.
    """
    is_loss_role = F.coalesce(F.col("role").isin(*loss_roles), F.lit(False))
    messages = turns.select(
        "conv_id",
        "turn",
        valid_text("text").alias("text"),
        is_loss_role.alias("bears_loss"),
    )
    numbered_messages = split_by_skew(messages, ["conv_id"]).each(
        lambda lane: lane.running(
            lane.rows.distinct(), ["conv_id"], messages.columns[1:], place=total("1")
        )
    )
    part = F.expr(f"(place - 1) DIV if(conv_id IS NULL, 1, {max_turns})").alias("part")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("place", F.struct("text", "bears_loss").alias("said")))
    )
    parts = numbered_messages.groupBy("conv_id", part).agg(
        sorted_turns["said"].alias("turns")
    )
    return parts.select(F.struct("conv_id", "part").alias("example_id"), "turns")


def tokenize_and_split(
    examples: DataFrame,
    tokenizer: str,
    limits: SequenceLimits = SequenceLimits(),
    end_id: int = 0,
) -> DataFrame:
    """Tokenize examples, appending `end_id` to each turn, and split them into pieces that fit within `limits`.

    Each piece has its `example_id`, its `start` and `length` within the example's `example_tokens` tokens, its
    `loss_tokens` count, its `ids` as little-endian 32-bit integers, their `ids_crc32` checksum and a `loss_mask` with
    one byte per token. Every token belongs to exactly one piece, so long texts are never truncated. An empty turn
    produces only `end_id`. No other columns are read.
    """
    encoder = WorkerSingleton(examples.sparkSession, CachedEncoder, tokenizer)
    end_token = np.array([end_id], "<u4")

    def tokenize_records(records: Iterator[dict]) -> Iterator[dict]:
        for batch in blocks(
            records, lambda example: sum(len(turn["text"]) for turn in example["turns"])
        ):
            encoded = iter(
                encoder.get().encode(
                    [turn["text"] for example in batch for turn in example["turns"]]
                )
            )
            for example in batch:
                turns = [
                    (next(encoded), turn["bears_loss"]) for turn in example["turns"]
                ]
                ids = b"".join(
                    part.tobytes()
                    for tokens, _ in turns
                    for part in (tokens, end_token)
                )
                loss_mask = b"".join(
                    bytes([is_loss_turn]) * (len(tokens) + 1)
                    for tokens, is_loss_turn in turns
                )
                yield from _split_example(example["example_id"], ids, loss_mask, limits)

    turns = F.col("turns").cast("array<struct<text: binary, bears_loss: boolean>>")
    id_type = examples.schema["example_id"].dataType.simpleString()
    pieces = map_records(
        examples.select("example_id", turns),
        f"example_id {id_type}, {_PIECE_SCHEMA}",
        tokenize_records,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def estimate_max_pieces(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> int:
    """Estimate how many pieces `tokenize_and_split` produces, assuming one token per byte.

    Scans the input but does not tokenize it.
    """
    max_tokens = F.aggregate(
        "turns",
        F.lit(0).cast("long"),
        lambda acc, turn: acc + F.octet_length(turn["text"]) + 1,
    )
    return (
        examples.agg(
            F.sum(F.ceil(max_tokens / min(limits.tokens, limits.loss_tokens)))
        ).first()[0]
        or 0
    )


def pack_pieces(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    expected_pieces: int | None = None,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece from `tokenize_and_split` a `sequence_id` and an `offset`, contiguous from 0 per sequence.

    `expected_pieces` determines the number of pools; if omitted, the pieces are counted. Sequence IDs are unique but
    not consecutive, and do not depend on the input partitioning. Duplicate pieces and those with a null `example_id`
    are packed normally. Ties between equally good fits go to the lowest example ID.

    Empty input returns an empty DataFrame. Output columns overwrite existing columns of the same name.
    """
    n_pools = max(
        math.ceil(
            (pieces.count() if expected_pieces is None else expected_pieces)
            / pool_pieces
        ),
        1,
    )
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    pool_col = unique_column_name(pieces, "pool")

    def pack_pool(records: Iterator[dict]) -> Iterator[dict]:
        sequence_index = 0
        for batch in iter_batches(records, 2 * pool_pieces):
            demands = np.array(
                [(piece["length"], 1, piece["loss_tokens"]) for piece in batch]
            )
            for piece_indices in bin_pack_sequences(demands, capacity):
                offset = 0
                for piece in (batch[index] for index in piece_indices):
                    yield piece | {
                        "sequence_id": (piece[pool_col] << 32) + sequence_index,
                        "offset": offset,
                    }
                    offset += piece["length"]
                sequence_index += 1

    schema = pieces.withColumns(
        {name: F.lit(None).cast("long") for name in ("sequence_id", "offset")}
    ).schema
    # Hash and sort on content too, so pieces are distributed evenly and deterministically when many rows share an ID.
    pooled_pieces = pieces.withColumn(
        pool_col, F.pmod(F.xxhash64(*_PIECE_KEY_COLUMNS), F.lit(n_pools))
    )
    return map_groups(
        pooled_pieces, pool_col, schema, pack_pool, order=_PIECE_KEY_COLUMNS
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and `loss_mask` and its segment start `offsets`."""
    segments = F.sort_array(F.collect_list(F.struct("offset", "ids", "loss_mask")))

    def concat_field(name: str) -> Column:
        return F.aggregate(
            segments[name], F.lit(b""), lambda acc, segment: F.concat(acc, segment)
        ).alias(name)

    return packed_pieces.groupBy("sequence_id").agg(
        concat_field("ids"),
        concat_field("loss_mask"),
        segments["offset"].alias("offsets"),
    )


def bin_pack_sequences(
    demands: np.ndarray, capacity: np.ndarray
) -> Iterator[list[int]]:
    """Yield the row indices of `demands` assigned to each sequence, in packing order.

    Demands and remaining capacity are normalized by `capacity`, and each dimension is weighted by its mean
    normalized demand across the pool.
    """
    if (demands > capacity).any():
        raise ValueError(
            "a piece exceeds the limits; cut and pack with the same limits"
        )
    is_full = demands[:, 0] == capacity[0]
    yield from ([row] for row in np.flatnonzero(is_full))

    is_pending = ~is_full
    demands_by_dim = np.ascontiguousarray(demands.T, float)
    weights = demands_by_dim.mean(axis=1) / capacity.astype(float) ** 3
    while len(candidates := np.flatnonzero(is_pending)):
        selected = []
        remaining = capacity.astype(float)
        candidate_demands = demands_by_dim.take(candidates, axis=1)
        while len(candidates):
            best = ((weights * remaining) @ candidate_demands).argmax()
            selected.append(candidates[best])
            remaining -= candidate_demands[:, best]
            fits = (candidate_demands <= remaining[:, None]).all(axis=0)
            fits[best] = False
            candidates = candidates[fits]
            candidate_demands = candidate_demands.compress(fits, axis=1)
        is_pending[selected] = False
        yield selected


def _split_example(
    example_id: object, ids: bytes, loss_mask: bytes, limits: SequenceLimits
) -> Iterator[dict]:
    start = 0
    while start < len(loss_mask):
        piece_mask = loss_mask[start : start + limits.tokens]
        if piece_mask.count(1) > limits.loss_tokens:
            piece_mask = piece_mask[
                : np.flatnonzero(np.frombuffer(piece_mask, bool))[limits.loss_tokens]
            ]
        end = start + len(piece_mask)
        yield {
            "example_id": example_id,
            "start": start,
            "length": end - start,
            "loss_tokens": piece_mask.count(1),
            "example_tokens": len(loss_mask),
            "ids": ids[4 * start : 4 * end],
            "loss_mask": piece_mask,
        }
        start = end
