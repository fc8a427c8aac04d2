"""Near-duplicate detection within edit distance 1, avoiding pairwise comparison in large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.operators.joins import join_lookup
from reelscope.operators.ordering import top_n_per_group
from reelscope.storage.scratch import checkpoint, materialize_to_scratch

# Maximum group size for pairwise comparison. Affects performance only, not results.
SMALL_GROUP = 64


def find_earliest_match(
    df: DataFrame,
    key: str,
    text: str,
    blocking_keys: Sequence[str],
    min_length: int = 6,
) -> DataFrame:
    """Return the lowest matching key and its edit distance for each row that matches a row with a lower key.

    Two rows match if they have the same `blocking_keys` and their texts are equal, or are both at least
    `min_length` (2 or more) code points long and one insertion, deletion or substitution apart. The result
    has the columns `key`, `original` and `distance`. Cost is linear in the row count, regardless of block size.
    """
    rows = _prune_candidates(
        checkpoint(df.select(key, *blocking_keys, text)), text, blocking_keys
    )
    candidates = _filter_shared_affix(rows, text, blocking_keys, min_length)
    exact_keys = [*blocking_keys, text]
    texts = checkpoint(
        candidates.groupBy(*exact_keys, "_shares_start").agg(F.min(key).alias("_first"))
    )

    patterns = _gap_patterns(
        texts.filter(F.length(text) >= min_length), text, blocking_keys
    )
    # Texts sharing a pattern differ at one position, so the alphabet size bounds each window partition.
    fuzzy_matches = (
        patterns.select(
            "_first",
            F.min("_first").over(Window.partitionBy("_high", "_low")).alias("_nearest"),
        )
        .filter(F.col("_nearest") < F.col("_first"))
        .groupBy("_first")
        .agg(F.min("_nearest").alias("_nearest"))
    )
    # Exact duplicates share a prefix, so an unmatched row has no exact duplicate and keeps its own key.
    with_first_key = join_lookup(
        rows, texts.filter("_shares_start"), exact_keys
    ).withColumn("_first", F.coalesce("_first", key))
    matches = join_lookup(with_first_key, fuzzy_matches, ["_first"]).select(
        key,
        F.coalesce("_nearest", "_first").alias("original"),
        F.col("_nearest").isNotNull().cast("int").alias("distance"),
    )
    return matches.filter(F.col("original") < F.col(key)).distinct()


def _prune_candidates(rows: DataFrame, text: str, group: Sequence[str]) -> DataFrame:
    """Drop rows in small groups that have no match within edit distance 1. Large groups are not filtered.

    `SMALL_GROUP` + 1 rows are enough to identify a large group, so each task shuffles at most that many per group.
    `rows` is read twice and should be materialized. The result is checkpointed.
    """
    group_window = Window.partitionBy(*group)
    text_value = F.col(text)
    top_rows = top_n_per_group(
        rows, group, [text], SMALL_GROUP + 1, "_place"
    ).withColumns(
        {
            "_size": F.count("*").over(group_window),
            "_texts": F.collect_list(text).over(group_window),
        }
    )
    similar_texts = F.filter(
        "_texts",
        lambda other: (other == text_value)
        | (F.levenshtein(other, text_value, 1) == 1),
    )
    is_candidate = F.col("_size").between(2, SMALL_GROUP) & (
        text_value.isNull() | (F.size(similar_texts) > 1)
    )
    exceeds_limit = F.col("_place") > SMALL_GROUP
    pruned = checkpoint(
        top_rows.filter(is_candidate | exceeds_limit).select(*rows.columns, "_place")
    )
    # Materialize for size statistics, so a short list of large groups is broadcast without reshuffling the rows.
    large_groups = materialize_to_scratch(pruned.filter(exceeds_limit).select(*group))
    return checkpoint(
        pruned.filter(~exceeds_limit)
        .drop("_place")
        .unionByName(join_lookup(rows, large_groups, group, "left_semi"))
    )


def _filter_shared_affix(
    rows: DataFrame, text: str, blocking_keys: Sequence[str], min_length: int
) -> DataFrame:
    """Keep candidates that share a prefix (`_shares_start`) or suffix with another row in their block.

    A single edit leaves the first or last half of the shorter text unchanged. This drops most rows with no
    false negatives; actual matches are determined later. A row is returned once per shared affix.
    """
    length = F.length(text)
    is_prefix = F.col("_shares_start")
    meets_min_length = length >= min_length
    # The shorter text has the same length or one character fewer. Below `min_length` it must match exactly.
    affix_lengths = F.sequence(F.floor((length - 1) / 2), F.floor(length / 2))
    affixes = (
        rows.withColumn(
            "_width",
            F.explode(
                F.when(meets_min_length, affix_lengths).otherwise(F.array(length))
            ),
        )
        .withColumn("_shares_start", F.explode(F.lit([True, False])))
        .filter(is_prefix | meets_min_length)
        .withColumn(
            "_end",
            F.when(is_prefix, F.left(text, "_width")).otherwise(
                F.right(text, "_width")
            ),
        )
        .drop("_width")
    )
    return _prune_candidates(
        affixes, text, [*blocking_keys, "_shares_start", "_end"]
    ).drop("_end")


def _gap_patterns(
    texts: DataFrame, text: str, blocking_keys: Sequence[str]
) -> DataFrame:
    """Generate a 128-bit hash (`_high`, `_low`) for each pattern with one wildcard outside a text's shared affix.

    The wildcard either replaces a character or is inserted between two. Distinct texts share a pattern if and
    only if they are one edit apart, so the text with a pattern's lowest key matches all others with that pattern.
    """
    text_value = F.col(text)
    position = F.col("_gap")
    is_prefix = F.col("_shares_start")
    midpoint = F.length(text_value) / 2
    first_position = F.when(is_prefix, F.ceil(midpoint)).otherwise(1)
    last_position = F.when(is_prefix, F.length(text_value) + 1).otherwise(
        F.floor(midpoint)
    )
    deletion_variant = F.when(
        position <= F.length(text_value),
        F.overlay(text_value, F.lit(""), position, F.lit(1)),
    )
    return (
        texts.withColumn("_gap", F.explode(F.sequence(first_position, last_position)))
        .withColumn("_rest", F.explode(F.array(text_value, deletion_variant)))
        .filter(F.col("_rest").isNotNull())
        .select(
            "_first",
            *[
                F.xxhash64(F.lit(name), *blocking_keys, position, "_rest").alias(name)
                for name in ("_high", "_low")
            ]
        )
    )
