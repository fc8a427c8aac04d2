"""Detect and standardize tags that would be counted separately due to case, whitespace or accent encoding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.numbers import number_array
from reelscope.functions.tags import TagField, distinct_tags
from reelscope.functions.text import normalize_text
from reelscope.operators.joins import join_lookup
from reelscope.operators.tags import explode_fields
from reelscope.storage.scratch import checkpoint, materialize_to_scratch

# Placeholders and junk values can also be misspelled, so nothing is excluded here.
TAG_FIELDS = [
    TagField(column, column) for column in ("genres", "countries", "directors")
]
BITS_PER_MISSPELLING = 64
MAX_BITMAP_WORDS = 2**17


def tag_spelling_variants(raw_df: DataFrame) -> DataFrame:
    """Return all variants of tags with multiple spellings, with the most frequent as `usual_spelling`."""
    spelling_counts = checkpoint(
        explode_fields(raw_df, TAG_FIELDS)
        .groupBy(F.col("field").alias("column_name"), F.col("tag").alias("spelling"))
        .agg(F.count("*").alias("occurrences"))
        .withColumn("name", normalize_text("spelling"))
    )
    most_frequent = F.min(F.struct(-F.col("occurrences"), "spelling"))["spelling"]
    canonical_spellings = (
        spelling_counts.filter(F.col("name") != "")
        .groupBy("column_name", "name")
        .agg(most_frequent.alias("usual_spelling"), F.count("*").alias("spellings"))
        .filter(F.col("spellings") > 1)
    )
    return join_lookup(
        spelling_counts, canonical_spellings, ["column_name", "name"], "inner"
    ).drop("name", "spellings")


def standardize_tags(raw_df: DataFrame) -> DataFrame:
    """Standardize spellings and deduplicate each tag list in the raw export before cleaning.

    A Bloom filter of the misspellings selects rows that may need correction. Only those rows are
    materialized and joined; the rest are rewritten without a join.
    """
    variants = tag_spelling_variants(raw_df).filter(
        F.col("spelling") != F.col("usual_spelling")
    )
    misspellings = materialize_to_scratch(
        variants.drop("occurrences").toDF("field", "tag", "usual_spelling")
    )
    is_candidate = _might_contain_any(misspellings)
    valid = raw_df.filter(~is_candidate).withColumns(
        {f.column: F.array_join(distinct_tags(f), f.sep) for f in TAG_FIELDS}
    )

    candidates = materialize_to_scratch(raw_df.filter(is_candidate))
    map_entry = F.struct(F.struct("field", "tag"), "usual_spelling")
    corrections = (
        join_lookup(
            explode_fields(candidates, TAG_FIELDS),
            misspellings,
            ["field", "tag"],
            "inner",
        )
        .groupBy("row_no")
        .agg(F.map_from_entries(F.collect_set(map_entry)).alias("_corrections"))
    )
    tag_exprs = {field.column: _standardize_tag_list(field) for field in TAG_FIELDS}
    return valid.unionByName(
        candidates.join(corrections, "row_no", "left")
        .withColumns(tag_exprs)
        .drop("_corrections")
    )


def _might_contain_any(misspellings: DataFrame) -> Column:
    """Build a Bloom filter predicate matching all rows with a misspelled tag. False positives rise as it fills."""
    n_words = min(
        misspellings.count() * BITS_PER_MISSPELLING // 64 + 1, MAX_BITMAP_WORDS
    )

    def word_index(tag: Column) -> Column:
        return F.pmod(F.hash(tag), F.lit(n_words))

    def bit_mask(tag: Column) -> Column:
        return F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.pmod(F.xxhash64(tag), F.lit(64)).cast("int"),
        )

    words = dict(
        misspellings.groupBy(word_index(F.col("tag")))
        .agg(F.bit_or(bit_mask(F.col("tag"))))
        .collect()
    )
    bitmap = number_array([words.get(i, 0) for i in range(n_words)], "bigint")
    tags = F.concat(
        *[F.coalesce(distinct_tags(field), F.array()) for field in TAG_FIELDS]
    )
    return F.exists(
        tags, lambda tag: F.get(bitmap, word_index(tag)).bitwiseAND(bit_mask(tag)) != 0
    )


def _standardize_tag_list(field: TagField) -> Column:
    def correct_spelling(tag: Column) -> Column:
        key = F.struct(F.lit(field.name).alias("field"), tag.alias("tag"))
        return F.coalesce(F.try_element_at("_corrections", key), tag)

    return F.array_join(
        F.array_distinct(F.transform(distinct_tags(field), correct_spelling)), field.sep
    )
