"""Change detection for re-fetched movies. `updates` may contain duplicate, late and out-of-order rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.columns import join_matching_names
from reelscope.functions.numbers import ratio
from reelscope.functions.times import days_between
from reelscope.operators.duplicates import dedup_by_key
from reelscope.operators.history import value_periods
from reelscope.plans.recipes import deduplicate_movies, drop_null_ids
from reelscope.plans.vocabulary import CONTENT_COLUMNS


def latest_first_order() -> list[Column]:
    """Return the sort order that puts a movie's latest update first. Rows that are not updates sort last."""
    return [F.desc("fetched_at"), F.desc("update_id")]


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each movie."""
    return dedup_by_key(drop_null_ids(updates), ["movie_id"], latest_first_order())


def catalog_changes(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each re-fetched movie as `new`, `same` or `changed` against the export, listing changed columns."""
    # Both sides have one row per movie and are already partitioned by the join key.
    joined = (
        get_latest_updates(updates)
        .alias("new")
        .join(deduplicate_movies(raw).alias("old"), "movie_id", "left")
    )
    change_flags = {
        name: ~F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}"))
        for name in CONTENT_COLUMNS
    }
    changed_cols = F.when(
        F.col("old.row_no").isNotNull(), join_matching_names(change_flags)
    )
    return joined.select(
        "movie_id",
        F.when(changed_cols.isNull(), "new")
        .when(changed_cols == "", "same")
        .otherwise("changed")
        .alias("change_type"),
        changed_cols.alias("changed_columns"),
        F.try_subtract("new.rating_count", "old.rating_count").alias("vote_gain"),
    )


def rating_history(updates: DataFrame) -> DataFrame:
    """Return the validity periods of each movie's scores. The highest `update_id` breaks timestamp ties."""
    scores = (
        updates.dropna(subset=["movie_id", "rating_score"])
        .groupBy("movie_id", "fetched_at")
        .agg(F.max_by("rating_score", "update_id").alias("rating_score"))
    )
    periods = value_periods(scores, "movie_id", "fetched_at", "rating_score")
    return periods.withColumnRenamed("count", "fetch_count")


def vote_growth(updates: DataFrame) -> DataFrame:
    """Compute each movie's votes gained per day between its first and last fetch with a non-null vote count."""
    fetch_order = F.struct("fetched_at", "update_id")
    spans = (
        updates.dropna(subset=["movie_id", "rating_count"])
        .groupBy("movie_id")
        .agg(
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.try_subtract(
                F.max_by("rating_count", fetch_order),
                F.min_by("rating_count", fetch_order),
            ).alias("vote_gain"),
        )
        .filter(F.col("first_fetched_at") < F.col("last_fetched_at"))
    )
    return spans.withColumn(
        "votes_per_day",
        ratio("vote_gain", days_between("first_fetched_at", "last_fetched_at")),
    )
