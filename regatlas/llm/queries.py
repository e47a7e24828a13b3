"""Predefined queries built on the corpus operators.

Each query takes a Spark session and a folder of `<table>.parquet` files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regatlas.llm.decontamination import find_contamination
from regatlas.llm.embedding_duplicates import find_embedding_duplicates
from regatlas.llm.frames import valid_text
from regatlas.llm.language_id import identify_languages, train_dictionaries
from regatlas.llm.line_dedup import remove_repeated_chunks
from regatlas.llm.near_duplicates import cluster_near_duplicates
from regatlas.llm.packing import (
    SequenceLimits,
    tokenize_and_split,
    documents_to_examples,
    estimate_max_pieces,
    pack_pieces,
)
from regatlas.llm.pretokens import read_tokenizer
from regatlas.llm.quality import score_quality, train_quality_model
from regatlas.llm.sharding import assign_shards, build_uniform_topology, shard_for_key
from regatlas.llm.token_counts import count_tokens
from regatlas.storage.scratch import materialize

NUM_FOLDS = 5
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LIMITS = SequenceLimits(tokens=1024, segments=32, loss_tokens=1024)
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
MIN_QUALITY = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` falls in the 20% holdout set, which is excluded from model training."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on the documents outside the holdout set."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_languages(
        docs, train_dictionaries(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "margin",
        "rejected",
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove chunks of lines that appear in an earlier document, and report which lines were removed."""
    return remove_repeated_chunks(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and token ID checksum."""
    return pack_documents(read_table(spark, folder, "documents"), with_ids=False)


def pack_documents(docs: DataFrame, with_ids: bool) -> DataFrame:
    """Tokenize and pack documents. If `with_ids` is false, only sizes and checksums are shuffled."""
    examples = documents_to_examples(docs)
    pieces = tokenize_and_split(
        examples, read_tokenizer(PACKING_TOKENIZER), SEQUENCE_LIMITS
    ).drop("loss_mask")
    expected_pieces = estimate_max_pieces(examples, SEQUENCE_LIMITS)
    packed_pieces = pack_pieces(
        pieces if with_ids else pieces.drop("ids"), SEQUENCE_LIMITS, expected_pieces
    )
    piece_exprs = (
        "example_id AS doc_id",
        "start",
        "length",
        "ids_crc32",
        "example_tokens AS doc_tokens",
    )
    return packed_pieces.selectExpr(
        *piece_exprs, "sequence_id", "offset", "loss_tokens", *["ids"] * with_ids
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot in a topology of four full regions.

    `grown_shard` is the document's shard after scaling out by one shard, which adds a fifth region.
    """
    text = valid_text("text")
    record_size = F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES
    docs = read_table(spark, folder, "documents")
    records = materialize(
        docs.select(
            "doc_id", record_size.alias("size"), F.crc32(text).alias("text_crc32")
        )
    )
    scaled_out_shard = shard_for_key("doc_id", build_uniform_topology(NUM_SHARDS + 1))
    assignments = assign_shards(
        records, build_uniform_topology(NUM_SHARDS), tell_apart=["text_crc32"]
    )
    return assignments.select(
        *records.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        scaled_out_shard.alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with the `benchmark` table: matched word count, locations and matched items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the 2048-token context window."""
    token_counts = count_tokens(
        read_table(spark, folder, "documents"), read_tokenizer(COUNTING_TOKENIZER)
    )
    n_bytes = F.octet_length(valid_text("text")).cast("long").alias("n_bytes")
    return token_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's edges and connected component at a cosine similarity threshold of 0.9."""
    return find_embedding_duplicates(read_table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, training on the `labels` outside the holdout set."""
    docs = read_table(spark, folder, "documents")
    model = train_quality_model(
        docs, read_table(spark, folder, "labels").where(~is_held_out())
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )
