"""Data quality for raw exports: validation, cleaning audits, duplicate resolution and imputation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.exact import decimal_mean
from reelscope.functions.missing import nan_to_null
from reelscope.functions.tags import first_tag
from reelscope.operators.cleaning import find_rule_violations, require_columns
from reelscope.operators.distribution import quantile_from_counts, value_counts
from reelscope.operators.duplicates import (
    conflicting_columns,
    distinct_versions,
    merge_copies,
)
from reelscope.operators.joins import join_lookup, attach_global_stats
from reelscope.operators.near_duplicates import find_earliest_match
from reelscope.plans.recipes import (
    clean_by_dropping,
    clean_by_imputing,
    deduplicate_movies,
    drop_null_ids,
    is_complete,
)
from reelscope.plans.vocabulary import CONTENT_COLUMNS, DIRECTORS, NUMERIC_COLUMNS
from reelscope.storage.scratch import checkpoint


@dataclass(frozen=True)
class ValidationLimits:
    """Inclusive bounds for valid years and scores."""

    min_year: int = 1880
    max_year: int = 2030
    min_score: float = 0
    max_score: float = 10


DEFAULT_LIMITS = ValidationLimits()


def validation_rules(
    raw: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS
) -> dict[str, Column]:
    """Map each rule name to a predicate that is true when a row of `raw` violates it."""
    require_columns(raw, ["row_no", "movie_id", *NUMERIC_COLUMNS])
    year, score, vote_count, collection_count = (
        nan_to_null(raw.schema[name]) for name in NUMERIC_COLUMNS
    )
    return {
        "id_missing": F.col("movie_id").isNull(),
        "year_invalid": ~year.between(limits.min_year, limits.max_year)
        | (year != F.rint(year)),
        "score_invalid": ~score.between(limits.min_score, limits.max_score),
        "count_negative": (vote_count < 0) | (collection_count < 0),
        "score_without_votes": (score > 0) & (vote_count == 0),
    }


def validate_catalog(
    raw: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row per rule violation. Neither cleaning recipe filters out these invalid values."""
    return find_rule_violations(raw, validation_rules(raw, limits)).select(
        "row_no", "rule", "movie_id"
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Count the rows each cleaning recipe would remove, by cause, in one scan and without running either recipe."""
    movie_stats = raw.groupBy("movie_id").agg(
        F.count("*").alias("rows"),
        F.min_by(~is_complete(raw), "row_no").cast("int").alias("incomplete"),
        F.count_if(F.col("genres").isNull()).alias("without_genres"),
    )

    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    def build_summary(
        recipe_name: str, duplicate_count: Column, incomplete_count: Column
    ) -> Column:
        return F.struct(
            F.lit(recipe_name).alias("recipe"),
            sum_or_zero("rows").alias("raw_rows"),
            duplicate_count.cast("bigint").alias("duplicate_rows"),
            incomplete_count.alias("incomplete_rows"),
            (duplicate_count + incomplete_count).alias("removed_rows"),
            (sum_or_zero("rows") - duplicate_count - incomplete_count).alias(
                "clean_rows"
            ),
        )

    dropping_stats = build_summary(
        "dropping", sum_or_zero("rows") - F.count("*"), sum_or_zero("incomplete")
    )
    imputing_stats = build_summary("imputing", F.lit(0), sum_or_zero("without_genres"))
    return movie_stats.agg(
        F.array(dropping_stats, imputing_stats).alias("recipes")
    ).select(F.inline("recipes"))


def compare_cleaning_recipes(raw: DataFrame) -> DataFrame:
    """Return each year's row count and mean score under both recipes, and its number of imputed rows."""
    dropping_stats = (
        clean_by_dropping(raw)
        .groupBy("year")
        .agg(
            F.count("*").alias("dropping_count"),
            decimal_mean("rating_score").alias("dropping_avg"),
        )
    )
    imputing_stats = (
        clean_by_imputing(raw)
        .groupBy("year")
        .agg(
            F.count("*").alias("imputing_count"),
            F.count_if("year_imputed").alias("filled_count"),
            decimal_mean("rating_score").alias("imputing_avg"),
        )
    )
    count_cols = ["dropping_count", "imputing_count", "filled_count"]
    return (
        dropping_stats.unionByName(imputing_stats, allowMissingColumns=True)
        .groupBy("year")
        .agg(
            *[
                F.max(name).alias(name)
                for name in [*count_cols, "dropping_avg", "imputing_avg"]
            ]
        )
        .fillna(0, subset=count_cols)
    )


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Report each duplicated movie's conflicting columns, and whether keeping its first row gets it dropped."""
    versions = distinct_versions(
        drop_null_ids(raw), "movie_id", "row_no", CONTENT_COLUMNS
    )
    complete = is_complete(versions)
    return versions.groupBy("movie_id").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("version_count"),
        conflicting_columns(CONTENT_COLUMNS).alias("conflicting_columns"),
        (~F.min_by(complete, "row_no") & F.bool_or(complete)).alias("lost_by_cleaning"),
    )


def merge_duplicate_records(raw: DataFrame) -> DataFrame:
    """Merge duplicates into one record per movie, taking the first non-missing value of each column."""
    return merge_copies(drop_null_ids(raw), "movie_id", "row_no", CONTENT_COLUMNS)


def relisted_movies(raw: DataFrame, min_title_length: int = 6) -> DataFrame:
    """Find near-duplicates of a movie with a lower id: same year and directors, and a fuzzy title match.

    Matching ignores case and surrounding spaces. Titles of at least `min_title_length` characters may be
    one edit apart.
    """
    movies = deduplicate_movies(drop_null_ids(raw)).select(
        "movie_id",
        "year",
        *[F.lower(F.trim(name)).alias(name) for name in ("directors", "title")]
    )
    candidates = movies.dropna().filter(
        (F.col("directors") != "") & (F.col("title") != "")
    )
    matches = find_earliest_match(
        candidates, "movie_id", "title", ["year", "directors"], min_title_length
    )
    return matches.withColumnsRenamed(
        {"original": "original_id", "distance": "title_distance"}
    )


def impute_year_by_director(raw: DataFrame) -> DataFrame:
    """Impute each missing year with the lead director's median year, falling back to the catalog median."""
    movies = checkpoint(
        deduplicate_movies(drop_null_ids(raw)).select(
            "movie_id",
            first_tag(DIRECTORS).alias("lead_director"),
            F.col("year").try_cast("int"),
        )
    )
    missing_year_df = movies.filter(F.col("year").isNull()).drop("year")
    known_year_df = movies.filter(F.col("year").isNotNull())

    # Also count every year under a null director, which serves as the catalog-wide rollup.
    rollup_keys = F.array_distinct(F.array(F.lit(None), "lead_director"))
    counts = value_counts(
        known_year_df.withColumn("lead_director", F.explode(rollup_keys)),
        ["lead_director"],
        "year",
    )
    # Each window partition has one row per distinct year, regardless of how many movies the director made.
    director_window = Window.partitionBy("lead_director")
    count_below = F.sum("n").over(director_window.orderBy("year")) - F.col("n")
    medians = checkpoint(
        counts.withColumns(
            {"below": count_below, "total": F.sum("n").over(director_window)}
        )
        .groupBy("lead_director")
        .agg(
            quantile_from_counts("year", 0.5).alias("median"), F.sum("n").alias("years")
        )
    )
    is_rollup = F.col("lead_director").isNull()
    catalog_stats = (
        medians.filter(is_rollup)
        .select("median", "years")
        .toDF("catalog_median", "catalog_years")
    )
    joined = attach_global_stats(
        join_lookup(missing_year_df, medians.filter(~is_rollup), ["lead_director"]),
        catalog_stats,
    )
    return joined.select(
        "movie_id",
        "lead_director",
        F.coalesce("median", "catalog_median").alias("filled_year"),
        F.when(F.col("median").isNull(), "catalog")
        .otherwise("director")
        .alias("basis"),
        F.coalesce("years", "catalog_years", F.lit(0)).alias("basis_count"),
    )
