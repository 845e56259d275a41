"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir). All but the last filter `docs` without modifying
its rows. `sf_dir` is the data directory, which also contains `labels` and `benchmark`. Every
stage handles nulls in any column, duplicate rows, extra columns and empty input.

When run as a script, it persists each stage's output, reports row counts, and resumes an
interrupted run.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from newsflow.llm.decontamination import drop_contaminated
from newsflow.llm.language import fit_language_model, filter_by_language
from newsflow.llm.packing import split_documents, pack_pieces
from newsflow.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    SEQUENCE_LENGTH,
    read_table,
)
from newsflow.llm.simhash import drop_near_duplicates
from newsflow.llm.stages import run_stages
from newsflow.llm.tokens import read_tokenizer
from newsflow.llm.toxicity import drop_toxic, fit_toxicity_model
from newsflow.session import build_session
from newsflow.workspace import IntermediateStore


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled texts in `sf_dir`.

    Null and empty texts are kept.
    """
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity_model(training_docs, labels))


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no confidently identified language."""
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near-duplicates.

    Documents are linked if their SimHashes over 4-word shingles are within Hamming distance 4.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a `benchmark` item, even if paraphrased.

    Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and return each with its token `ids` and sequence position.

    Null text is treated as empty.
    """
    chunks = split_documents(
        docs, read_tokenizer(PACKING_TOKENIZER), SEQUENCE_LENGTH, PACKING_END_ID
    )
    return pack_pieces(chunks, SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    store = IntermediateStore()
    for _, stage in STAGES:
        docs = store.finish(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the stages that have no output yet, and print each stage's row count and table."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table of each stage"
    )
    options = parser.parse_args(argv)
    spark = spark or build_session()
    documents = read_table(spark, options.data, "documents")
    for result in run_stages(documents, STAGES, options.data, options.output):
        print(*result, sep="\t")


if __name__ == "__main__":
    main()
