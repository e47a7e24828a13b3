"""Tokenize texts word by word with a per-worker cache, so repeated words skip the tokenizer.

Texts are split only at the tokenizer's own pre-token boundaries: before a word's leading space, and between a
word and trailing punctuation. Each slice is almost always a single pre-token. If it contains several, the
tokenizer splits it further, so the token IDs match those from encoding the whole text.
"""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from regatlas.llm.tasks import blocks

STRETCH_BYTES = 1 << 18
KEY_BYTES = 24
CACHE_BITS = 20
MAX_CACHED_IDS = 1 << 23

_SPACE = 1
_VISIBLE = 2
_ALPHANUMERIC = 4
_CLOSING = 8
# Pattern for each byte class. 0xC2 and 0xE1-0xE3 are excluded from _VISIBLE because they can start a Unicode space.
_BYTE_CLASS_PATTERNS = {
    _SPACE: rb" ",
    _VISIBLE: rb"[^\x00-\x20\xc2\xe1-\xe3]",
    _ALPHANUMERIC: rb"[0-9A-Za-z]",
    _CLOSING: rb"[.,;:!?\n]",
}
_BYTE_CLASS_TABLE = bytes(
    sum(
        flag
        for flag, pattern in _BYTE_CLASS_PATTERNS.items()
        if re.match(pattern, bytes([code]))
    )
    for code in range(256)
)
_WORD_START_PATTERN = re.compile(
    _BYTE_CLASS_PATTERNS[_SPACE] + _BYTE_CLASS_PATTERNS[_VISIBLE]
)
# Row n pads a key from byte n onward with 0xFF, which never occurs in valid UTF-8.
_PADDING_MASKS = np.triu(np.full((KEY_BYTES + 1, KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_PROBE_TEXT = "It's 12,345.6 km:  a\n\n b\tc , Déjà vu!\nΣ 漢字 x  y. "


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a `tokenizers` JSON definition from `folder`, which defaults to `$TOKENIZER_DIR`.

    Raises `ValueError` if the tokenizer's tokens span word boundaries, since word-by-word encoding would change
    its token IDs.
    """
    definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )
    encoder = CachedEncoder(definition, cache_bits=1)
    probe = _PROBE_TEXT + "".join(
        token.content for token in encoder.tokenizer.get_added_tokens_decoder().values()
    )
    if (
        encoder.encode([probe.encode()])[0].tolist()
        != encoder.tokenizer.encode(probe, add_special_tokens=False).ids
    ):
        raise ValueError(f"{name} does not encode a text word by word")
    return definition


@dataclass(frozen=True)
class Pretokens:
    """Pre-tokens stored as slices of `data`, each with its padded bytes as a fixed-width lookup key."""

    data: bytes
    starts: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray

    def take(self, indices: np.ndarray) -> "Pretokens":
        return Pretokens(
            self.data,
            self.starts[indices],
            self.sizes[indices],
            self.keys.take(indices, axis=0),
        )

    def words(self) -> list[bytes]:
        return [
            self.data[start : start + size]
            for start, size in zip(self.starts.tolist(), self.sizes.tolist())
        ]


def map_text_chunks(
    func: Callable[[list[bytes]], Iterable], texts: list[bytes]
) -> Iterator[list]:
    """Apply `func` to batches of text chunks and yield one list of chunk results per text.

    Texts are chunked at word boundaries to limit peak memory usage.
    """

    def split_into_chunks(text: bytes) -> list[bytes]:
        offsets = [0]
        while match := _WORD_START_PATTERN.search(text, offsets[-1] + STRETCH_BYTES):
            offsets.append(match.start())
        return [text[start:end] for start, end in zip(offsets, [*offsets[1:], None])]

    chunks_by_text = list(map(split_into_chunks, texts))
    results = chain.from_iterable(
        map(func, blocks(chain.from_iterable(chunks_by_text), len))
    )
    return (list(islice(results, len(chunks))) for chunks in chunks_by_text)


def pretokenize_texts(texts: list[bytes]) -> tuple[Pretokens, np.ndarray]:
    """Return the pre-tokens of all texts in order, and the pre-token indices of the text boundaries."""
    data = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    byte_classes = np.frombuffer(
        (b"\0%b\0\0" % data).translate(_BYTE_CLASS_TABLE), np.uint8
    )
    previous = byte_classes[:-2]
    current = byte_classes[1:-1]
    following = byte_classes[2:]
    is_boundary = ((current == _SPACE) & (following & _VISIBLE > 0)) | (
        (previous & _ALPHANUMERIC > 0) & (current & _CLOSING > 0)
    )
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return split_at_offsets(data, offsets), np.searchsorted(offsets, text_offsets)


def split_at_offsets(data: bytes, offsets: np.ndarray) -> Pretokens:
    """Split `data` into the slices between consecutive byte offsets."""
    starts, sizes = offsets[:-1], np.diff(offsets)
    windows = np.ndarray(
        len(data) + 1, f"V{KEY_BYTES}", data + bytes(KEY_BYTES), strides=1
    )
    keys = windows[starts].view(np.uint64).reshape(-1, KEY_BYTES // 8)
    return Pretokens(
        data, starts, sizes, keys | _PADDING_MASKS.take(sizes, axis=0, mode="clip")
    )


@dataclass(frozen=True)
class HashTable:
    """Direct-mapped cache from pre-tokens to numeric values, backed by two flat arrays.

    Each pre-token hashes to one slot, and the last write wins on a collision. Keys store the raw bytes, so there
    are no false hits. Pre-tokens longer than `KEY_BYTES` always miss.
    """

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def empty(cls, bits: int, value_type: np.dtype | type) -> "HashTable":
        return cls(
            np.tile(_PADDING_MASKS[0], (1 << bits, 1)), np.zeros(1 << bits, value_type)
        )

    def clear(self) -> None:
        self.keys[:] = _PADDING_MASKS[0]

    def get(self, pretokens: Pretokens) -> tuple[np.ndarray, np.ndarray]:
        """Return a value for each pre-token and the indices of cache misses, whose values are undefined."""
        slots = self._slots(pretokens)
        is_miss = pretokens.sizes > KEY_BYTES
        for key_mismatch in (self.keys.take(slots, axis=0) != pretokens.keys).T:
            is_miss |= key_mismatch
        return self.values.take(slots, axis=0), np.flatnonzero(is_miss)

    def put(self, pretokens: Pretokens, values: np.ndarray) -> None:
        reversed_indices = np.flatnonzero(pretokens.sizes <= KEY_BYTES)[::-1]
        slots, unique_positions = np.unique(
            self._slots(pretokens)[reversed_indices], return_index=True
        )
        self.keys[slots] = pretokens.keys[reversed_indices[unique_positions]]
        self.values[slots] = values[reversed_indices[unique_positions]]

    def _slots(self, pretokens: Pretokens) -> np.ndarray:
        return (
            (pretokens.keys @ _HASH_MULTIPLIERS)
            >> np.uint64(65 - len(self.keys).bit_length())
        ).view(np.int64)


class CachedEncoder:
    """Tokenizer wrapper with a cache of about 50 MB that is cleared when full."""

    def __init__(
        self,
        definition: str,
        cache_bits: int = CACHE_BITS,
        cached_ids: int = MAX_CACHED_IDS,
    ):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._spans = HashTable.empty(cache_bits, np.dtype((np.int32, 2)))
        id_type = np.min_scalar_type(max(self.tokenizer.get_vocab().values()))
        self._ids = np.empty(cached_ids, id_type)
        self._used = 0

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token IDs of each text."""
        return list(map(np.concatenate, map_text_chunks(self._encode_block, texts)))

    def count(self, pretokens: Pretokens) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        return self._locate(pretokens)[:, 1]

    def _encode_block(self, texts: list[bytes]) -> list[np.ndarray]:
        pretokens, text_bounds = pretokenize_texts(texts)
        starts, counts = self._locate(pretokens).T
        token_offsets = np.concatenate([[0], np.cumsum(counts)])
        ids = self._ids[
            np.repeat(starts - token_offsets[:-1], counts)
            + np.arange(token_offsets[-1])
        ].astype("<u4")
        return np.split(ids, token_offsets[text_bounds[1:]])[:-1]

    def _locate(self, pretokens: Pretokens) -> np.ndarray:
        """Return each pre-token's `(start, count)` span in the token ID buffer, tokenizing any cache misses."""
        if self._used + pretokens.sizes.sum() > len(self._ids) and self._used:
            self._spans.clear()
            self._used = 0
        spans, miss_indices = self._spans.get(pretokens)
        if len(miss_indices):
            uncached = pretokens.take(miss_indices)
            word_to_index = {}
            word_indices = [
                word_to_index.setdefault(word, len(word_to_index))
                for word in uncached.words()
            ]
            spans[miss_indices] = self._learn(list(word_to_index))[word_indices]
            self._spans.put(uncached, spans[miss_indices])
        return spans

    def _learn(self, words: list[bytes]) -> np.ndarray:
        encoded = self.tokenizer.encode(
            list(map(bytes.decode, words)),
            is_pretokenized=True,
            add_special_tokens=False,
        )
        counts = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        start, self._used = self._used, self._used + len(encoded)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = encoded.ids
        return np.column_stack([start + np.cumsum(counts) - counts, counts])
