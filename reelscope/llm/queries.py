"""Queries that run the corpus operators on a directory of tables and return easily comparable results.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality) and `embeddings` (vec_id,
embedding), each stored as a Parquet file or directory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import (
    byte_pairs,
    credentials,
    language,
    neighbours,
    packing,
    privacy,
    quality,
    records,
    sharding,
)
from reelscope.llm.near_duplicates import find_near_duplicates
from reelscope.llm.rows import text_or_empty
from reelscope.llm.spans import Rule, format_spans, get_rule_kinds
from reelscope.llm.tokens import ID_TYPE, vocabulary_path
from reelscope.sources.tables import read_table
from reelscope.storage.scratch import create_scratch_folder, materialize_to_scratch

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return read_table(spark, data_dir, table_name, as_stored=True)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. About 20% are flagged `held_out` and excluded from training."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(text_or_empty("doc_id")) % 5 == 0)
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts by kind and a digest of strong matches, plus strong and linked weak spans."""
    return _span_report(
        credentials.find_secrets(_read_texts(spark, data_dir)), credentials.STRONG_RULES
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    encoded = byte_pairs.encode_texts(
        _read_texts(spark, data_dir), vocabulary_path(RANKS_FILE), verify=True
    )
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", _n_tokens(), *digests)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards by id range. Shards are balanced by `bytes`, so `grown_shard` is always null."""
    size = sharding.line_size("text").alias("size")
    checksum = F.crc32(text_or_empty("text")).alias("text_crc32")
    sizes = materialize_to_scratch(
        _read_texts(spark, data_dir).select("doc_id", size, checksum)
    )
    assigned = sharding.assign_shards(sizes, 16, "size")
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


BALANCED_SHARDS_SQL = """
WITH sized AS (
    SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size FROM documents
), cut AS (
    SELECT *, (2 * sum(size) OVER (ORDER BY doc_id) - size) * 16 // (2 * sum(size) OVER ()) AS shard FROM sized
)
SELECT doc_id, size, shard::INTEGER AS shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM cut
"""


def token_record_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary records ending in token id 2, then read them back and summarize each record."""
    path = create_scratch_folder(spark, "records")
    records.write_documents(
        _read_texts(spark, data_dir), path, vocabulary_path(TOKENIZER_FILE), end_id=2
    )
    records_df = records.read_records(spark, path)
    return records_df.select(
        F.col("id").alias("doc_id"),
        "start",
        _n_tokens(),
        F.crc32("ids").alias("ids_crc32"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=3, threshold=0.85
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    tokenizer_path = vocabulary_path(TOKENIZER_FILE)
    sequences = packing.pack_documents(
        _read_texts(spark, data_dir), tokenizer_path, capacity=1024, end_id=0
    )
    chunks = packing.unpack_pieces(sequences).withColumn("ids_crc32", F.crc32("ids"))
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search_index(
        neighbours.build_index(embeddings),
        embeddings.filter(F.col("vec_id") % 50 == 0),
        k=5,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and a tree model trained on `labels`."""
    docs = _read_texts(spark, data_dir)
    model = quality.fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return quality.score_quality(docs, model).drop("text")


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts by kind and a digest of entities, plus all spans including disclosure terms."""
    return _span_report(
        privacy.find_personal_data(_read_texts(spark, data_dir)), privacy.ENTITY_RULES
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def _n_tokens() -> Column:
    return (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens")


def _span_report(findings: DataFrame, base_rules: Sequence[Rule]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = get_rule_kinds(base_rules)
    counts = [
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256")
    return findings.select(
        "doc_id", *counts, digest, format_spans(F.col("spans")).alias("spans")
    )
