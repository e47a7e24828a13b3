"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

`<tables>` is a directory containing `documents.parquet` and `benchmark.parquet`. Each stage takes the session,
the output of the previous stage, and that directory. All stages except the last preserve the input columns,
regardless of their names. Empty input produces empty output, and there is no limit on text length.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regatlas.llm.decontamination import find_contamination
from regatlas.llm.language_id import identify_languages, train_dictionaries
from regatlas.llm.line_dedup import remove_repeated_chunks
from regatlas.llm.near_duplicates import drop_near_duplicates
from regatlas.llm.queries import is_held_out, pack_documents, read_table
from regatlas.session import build_session
from regatlas.storage.scratch import new_scratch_path, scratch_scope
from regatlas.storage.tables import Table


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is ambiguous, or whose text is null or contains no letters.

    The classifier is trained on the input's `lang` column. Rows with a null `lang` are excluded from training
    but still classified. Duplicate rows are either all kept or all dropped.
    """
    classified = identify_languages(
        _wrap_documents(docs), train_dictionaries(docs.where(~is_held_out()))
    )
    return classified.where("NOT rejected").select("document.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate chunks of lines from all but the lowest `doc_id`, updating `n_chars` for modified texts.

    Documents left blank by the removal are dropped. Null and empty texts pass through, and duplicate rows
    receive the same edits.
    """
    deduplicated = remove_repeated_chunks(_wrap_documents(docs))
    is_modified = F.col("removed_lines") > 0
    updated_doc = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField("n_chars", F.length("text"))
    retained = deduplicated.where(~is_modified | F.col("text").rlike(r"\S"))
    return retained.select(
        F.when(is_modified, updated_doc).otherwise(F.col("document")).alias("document")
    ).select("document.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest `doc_id` (nulls last) in each group of exact and near duplicates.

    Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Null and empty texts pass through."""
    flagged = find_contamination(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.where("NOT contaminated").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, with one row per segment and its `ids`. Null text counts as empty."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("language_id", keep_clear_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result to a Parquet table under `output` and reading it back.

    Rerunning with the same `output` skips completed stages. If `output` is omitted, a scratch directory is used.
    """
    output = output or new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        stage_table = Table(spark, f"{output}/{name}")
        with scratch_scope(spark):
            docs = (
                stage_table.read()
                if stage_table.exists()
                else stage_table.replace(stage_fn(spark, docs, sf_dir))
            )
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Nest each row in a `document` struct next to its id and text, so output columns can't overwrite input columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="a folder for the table of each stage; that of a stopped run resumes it",
    )
    args = parser.parse_args()
    run(build_session(), args.tables, args.output)


if __name__ == "__main__":
    main()
