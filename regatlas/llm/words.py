"""Word splitting and hashing. A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""

import re

import numpy as np
from xxhash import xxh3_64_intdigest

WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

_NORMALIZATION_TABLE = bytes(
    code if WORD_PATTERN.match(chr(code)) else ord(" ") for code in range(256)
).lower()


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per sliding window of `width` words. Shorter non-empty input produces a single shingle."""
    width = min(width, len(word_hashes))
    num_shingles = len(word_hashes) - width + 1
    shingles = word_hashes[:num_shingles]
    for offset in range(1, width):
        shingles = (
            splitmix64_mix(shingles) + word_hashes[offset : offset + num_shingles]
        )
    return shingles


def splitmix64_mix(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, which mixes every input bit into all 64 output bits."""
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))
