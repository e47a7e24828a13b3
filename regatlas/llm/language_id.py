"""Identify the language of a text by comparing its compressed size under per-language zstandard dictionaries."""

import re

import numpy as np
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regatlas.llm.frames import hash_uniform, expand_struct, valid_text
from regatlas.llm.tasks import WorkerSingleton, map_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Compress in independent windows; otherwise back-references within a long text outweigh the dictionary.
WINDOW_BYTES = 1024
# Each byte saved multiplies a language's likelihood by this factor.
ODDS_PER_BYTE = 2.0

# Texts and dictionaries are normalized to lowercase words. Scripts without spaces are split every 32 characters.
_WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}]{1,32}"
_LETTERS_ONLY_TABLE = re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256)))


def train_dictionaries(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    texts_per_language: int = 2_000,
    words_per_language: int = 4_000,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each language from a sample of about `texts_per_language` distinct texts.

    Each dictionary holds the top `words_per_language` words by document frequency, with the most frequent last,
    where back-references are cheapest. Counting distinct texts keeps duplicates, noise and mislabelled rows from
    dominating it. Rows with a null language or no letters are ignored.
    """
    labelled = docs.select(
        F.col(language).cast("string").alias("lang"), valid_text(text).alias("text")
    )
    labelled = labelled.where("lang IS NOT NULL").where(F.col("text").rlike(r"\p{L}"))
    # Duplicates hash to the same value, so the sampling fraction must be based on the distinct count.
    text_counts = (
        labelled.groupBy("lang")
        .agg(F.count_distinct(F.xxhash64("text")))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"{language} has more than {MAX_LANGUAGES} values")
    if not text_counts:
        return {}
    fractions = F.create_map(
        *(
            F.lit(item)
            for lang, count in text_counts
            for item in (lang, texts_per_language / count)
        )
    )
    sample = labelled.where(hash_uniform("text") < fractions[F.col("lang")]).distinct()

    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    )
    word_counts = (
        sample.select("lang", F.explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    ranked = word_counts.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("lang").orderBy(F.desc("count"), "word")
        ),
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("rank", "word")), asc=False)[
        "word"
    ]
    vocabularies = (
        ranked.where(F.col("rank") <= words_per_language)
        .groupBy("lang")
        .agg(F.array_join(sorted_words, " "))
    )
    return {lang: f" {content} ".encode() for lang, content in vocabularies.collect()}


def identify_languages(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    text: str = "text",
    min_margin: float = 0.01,
) -> DataFrame:
    """Predict each text's language, adding `lang_pred`, `score` (0 to 1), `margin` and `rejected`.

    The margin is the fraction of bytes that the best dictionary saves over the second best. Texts with a margin
    below `min_margin` are rejected. Ties are broken alphabetically. Texts that are null or have no letters are
    labelled `und` with score 0 and rejected. With fewer than two dictionaries no other text is rejected, and with
    no dictionaries every text is labelled `und`.

    Rows are classified independently, without a shuffle, and long texts are never truncated.
    Empty input returns an empty DataFrame. Output columns overwrite existing columns with the same name.
    """
    classifier = WorkerSingleton(docs.sparkSession, _LanguageClassifier, dictionaries)

    def classify_batch(texts: list[bytes]) -> list[tuple]:
        predictions = map(classifier.get().classify, texts)
        return [
            (lang, score, margin, margin == 0 or margin < min_margin)
            for lang, score, margin in predictions
        ]

    return expand_struct(
        docs,
        map_texts(
            text,
            "lang_pred string, score double, margin double, rejected boolean",
            classify_batch,
        ),
    )


class _LanguageClassifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = sorted(dictionaries)
        self.compressors = [
            _build_compressor(dictionaries[lang]) for lang in self.languages
        ]

    def classify(self, text: bytes) -> tuple[str, float, float]:
        """Return the predicted language, score and margin for a text."""
        decoded = text.decode()
        if not any(map(str.isalpha, decoded)):
            return UNDETERMINED, 0.0, 0.0
        if len(self.languages) < 2:
            return (
                (self.languages[0], 1.0, 1.0)
                if self.languages
                else (UNDETERMINED, 0.0, 1.0)
            )

        normalized = b" %b " % b" ".join(
            decoded.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
        )
        windows = [
            normalized[offset : offset + WINDOW_BYTES]
            for offset in range(0, len(normalized), WINDOW_BYTES)
        ]
        # zstandard stores very short inputs uncompressed regardless of the dictionary, so pad to force compression.
        windows[-1] += bytes(64)
        sizes = np.array(
            [
                sum(len(compressor.compress(window)) for window in windows)
                for compressor in self.compressors
            ]
        )
        best, second = np.argsort(sizes, kind="stable")[:2]
        score = 1 / np.sum(ODDS_PER_BYTE ** (sizes[best] - sizes))
        return (
            self.languages[best],
            float(score),
            float(1 - sizes[best] / sizes[second]),
        )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a dictionary compressor tuned for short matches and minimal frame overhead."""
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=18,
        hash_log=16,
        chain_log=16,
        search_log=3,
        min_match=4,
        write_content_size=False,
    )
    # Pad the content because zstandard ignores dictionaries shorter than eight bytes.
    dictionary = zstandard.ZstdCompressionDict(
        content + b"\n" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
