"""Synthetic text and small DataFrames for the corpus tests."""

import os
import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support.frames import get_physical_plan

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ("ka", "mi", "to", "ru", "shi", "no", "ye", "wa"),
    "br": ("brog", "und", "sch", "ölf", "arz", "gt", "eim", "pf"),
    "ру": ("ра", "бо", "ты", "ще", "ний", "до", "ль", "ст"),
}

# Synthetic texts covering tokenizer edge cases.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "a  ",
    "b \n\n c\t\td\r\n e",
    "It's  they'LL 12,345.60 . , !?",
    "x<|endoftext|> y <|startoftext|>.<|endoftext",
    "école ́ ΟΔΟΣ. İstanbul ẞ",
    "no break   wide 　 next \x85 line \x1c sep",
    "漢字かな交じり文 😀😀 \x00 nul",
    "z" * 23 + " " + "z" * 23 + " " + "z" * 24 + " " + "z" * 3000,
)


def prose(seed: int, words: int, language: str = "ka") -> str:
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )


def replace_words(text: str, positions: Iterable[int], suffix: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}x{suffix}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    return spark.createDataFrame(
        list(zip(ids or range(len(texts)), texts)), "doc_id BIGINT, text STRING"
    )


def with_placeholder_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns, each set to its own column name."""
    return df.withColumns({name: F.lit(name) for name in names})


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def connected_component_labels(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def uses_python_workers(df: DataFrame) -> bool:
    return bool(re.search("Python|Arrow|Pandas|ExistingRDD", get_physical_plan(df)))
