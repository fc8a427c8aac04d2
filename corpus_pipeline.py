"""Pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the table directory, and processes the full output
of the previous stage. All stages except the last preserve the input columns, including any extra ones. Every
stage reads the full text and accepts empty input, null ids and duplicate rows; `near_dedup` reduces
duplicates to a single row. See the operator docstrings for details.

    spark-submit corpus_pipeline.py TABLES OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import language, near_duplicates, packing, privacy, quality
from reelscope.llm.queries import TOKENIZER_FILE, read_corpus_table
from reelscope.llm.records import write_sequences
from reelscope.llm.tokens import vocabulary_path
from reelscope.session import build_session
from reelscope.storage.scratch import scratch_scope, materialize_to_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop null texts, texts without letters and, if `lang` provides training labels, those not confidently classified."""
    model = language.fit_language_model(docs)
    return (
        language.filter_by_language(docs, model)
        if model.languages
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or rejected by a tree model trained on the `labels` table."""
    return quality.filter_by_quality(
        docs,
        quality.fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels")),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingles, similarity threshold 0.8), keeping one lowest-id row per cluster."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it, and update `n_chars`. No rows are dropped."""
    return privacy.sanitise(
        docs, length_col="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 1,024 token ids, with `pieces` and `doc_ids`. Null text counts as empty."""
    sequences = packing.pack_documents(
        docs, vocabulary_path(TOKENIZER_FILE), capacity=1024, end_id=0
    )
    return sequences.withColumn("doc_ids", F.col("pieces.doc_id"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into binary records of packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder in which the records are published as a new version"
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with scratch_scope(spark):
        print(write_sequences(run(spark, args.tables), args.output))


if __name__ == "__main__":
    main()
