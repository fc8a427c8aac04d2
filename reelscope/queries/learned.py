"""Queries that fit models to the exported catalog."""

from pyspark.sql import DataFrame, SparkSession

from reelscope.models import director_clusters, imputation, rating_prior, year_effects
from reelscope.queries.inputs import cleaned_movies, identified_movies, raw_movies
from reelscope.sources.reports import show_report
from reelscope.storage.scratch import create_scratch_folder


def fit_rating_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the prior mean and vote threshold for weighted scores by maximum likelihood."""
    return rating_prior.fit_rating_prior(cleaned_movies(spark, data_dir))


def year_adjusted_director_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return director scores adjusted for release-year effects."""
    return year_effects.year_adjusted_director_scores(
        identified_movies(spark, data_dir)
    )


def predict_missing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a score for every movie, including unrated movies."""
    return imputation.predict_missing_scores(
        raw_movies(spark, data_dir), create_scratch_folder(spark, "score-model")
    )


def predict_missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a release year for every movie, to improve on median imputation."""
    return imputation.predict_missing_years(
        raw_movies(spark, data_dir), create_scratch_folder(spark, "year-model")
    )


def predict_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every movie that has a summary."""
    return imputation.predict_missing_genres(
        raw_movies(spark, data_dir), create_scratch_folder(spark, "genre-model")
    )


def cluster_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group established directors into eight clusters by genre mix, print a summary and return the assignments."""
    clusters = director_clusters.cluster_directors(identified_movies(spark, data_dir))
    show_report(
        "Clusters of directors", director_clusters.describe_clusters(clusters.centres)
    )
    return clusters.members
