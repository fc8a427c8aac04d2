"""Model-based imputation of missing movie scores, years and genres.

Each movie is assigned a `role`: `missing` if it has no label, `holdout` if its ID is divisible by five, and
`train` otherwise. Models are fitted on training labels only. Each job publishes its model to `model_folder`,
reloads it to predict for all movies, and prints the holdout metric alongside that of the constant
baseline the model is meant to replace.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.missing import nan_to_null
from reelscope.functions.tags import distinct_tags
from reelscope.functions.text import distinct_words
from reelscope.models.tag_regression import TagRegression
from reelscope.models.word_votes import WordVotes
from reelscope.operators.distribution import exact_quantile
from reelscope.plans.recipes import deduplicate_movies, drop_null_ids
from reelscope.plans.vocabulary import DIRECTORS, GENRES, KNOWN_COUNTRIES, NO_SUMMARY
from reelscope.sources.reports import show_report
from reelscope.storage.scratch import checkpoint
from reelscope.storage.versions import VersionedFolder

HOLDOUT_ONE_IN = 5


def predict_missing_scores(raw: DataFrame, model_folder: str) -> DataFrame:
    """Compute each movie's `predicted_score` from its directors, genres, countries, era and popularity."""
    movies = deduplicate_movies(drop_null_ids(raw))
    era = F.floor(F.col("year").try_cast("int") / 5).cast("string")
    token_cols = {**_tag_tokens(), "era": F.array(era)}
    smoothing = {"directors": 3.0, "genres": 20.0, "countries": 20.0, "era": 20.0}
    numeric_cols = {
        "log_votes": _log_count("rating_count"),
        "log_saves": _log_count("collect_count"),
        "no_votes": F.col("rating_count").eqNullSafe(0).cast("double"),
    }
    examples = _build_examples(
        movies,
        nan_to_null(movies.schema["rating_score"]),
        {**token_cols, **numeric_cols},
    )
    predictions = _run_regression(
        examples, smoothing, list(numeric_cols), model_folder, places=3
    )

    mean_score = _training_rows(examples).agg(F.avg("label")).first()[0]
    _report_holdout_metric(
        predictions, "root mean squared error", mean_score, _root_mean_squared_error
    )
    return predictions.toDF("movie_id", "role", "rating_score", "predicted_score")


def predict_missing_years(raw: DataFrame, model_folder: str) -> DataFrame:
    """Compute each movie's `predicted_year` from its directors, genres, countries and summary."""
    movies = deduplicate_movies(drop_null_ids(raw))
    token_cols = {**_tag_tokens(), "words": distinct_words("summary")}
    smoothing = {"directors": 0.3, "genres": 20.0, "countries": 20.0, "words": 20.0}
    examples = _build_examples(movies, F.col("year").try_cast("int"), token_cols)
    predictions = _run_regression(examples, smoothing, [], model_folder, places=0)

    median_year = exact_quantile(_training_rows(examples), "label", 0.5)
    _report_holdout_metric(
        predictions,
        "mean absolute error, 50 years at most",
        median_year,
        _capped_absolute_error,
    )
    int_predictions = predictions.withColumn(
        "prediction", F.col("prediction").try_cast("int")
    )
    return int_predictions.toDF("movie_id", "role", "year", "predicted_year")


def predict_missing_genres(raw: DataFrame, model_folder: str) -> DataFrame:
    """Compute a `predicted_genre` for each movie with a summary, by weighted voting over the summary's words."""
    movies = deduplicate_movies(drop_null_ids(raw)).filter(
        ~F.trim("summary").isin("", NO_SUMMARY)
    )
    genres = distinct_tags(GENRES)
    examples = _build_examples(
        movies, F.when(F.size(genres) > 0, genres), {"words": distinct_words("summary")}
    )
    model_store = VersionedFolder(raw.sparkSession, model_folder)
    with model_store.new_version() as path:
        WordVotes.fit(_training_rows(examples), path)
    classifier = WordVotes.load(raw.sparkSession, model_store.current_path())
    predictions = checkpoint(classifier.predict(examples, "movie_id"))

    if classifier.commonest is not None:
        _report_holdout_metric(predictions, "hit rate", classifier.commonest, _hit_rate)
    return predictions.select(
        "movie_id", "role", F.col("prediction").alias("predicted_genre")
    )


def _tag_tokens() -> dict[str, Column]:
    return {
        field.column: distinct_tags(field)
        for field in (DIRECTORS, GENRES, KNOWN_COUNTRIES)
    }


def _log_count(column: str) -> Column:
    return F.log1p(F.greatest(column, F.lit(0)))


def _build_examples(
    movies: DataFrame, label: Column, features: Mapping[str, Column]
) -> DataFrame:
    is_holdout = F.col("movie_id") % HOLDOUT_ONE_IN == 0
    role = (
        F.when(label.isNull(), "missing").when(is_holdout, "holdout").otherwise("train")
    )
    feature_cols = [feature.alias(name) for name, feature in features.items()]
    return checkpoint(
        movies.select(
            "movie_id", role.alias("role"), label.alias("label"), *feature_cols
        )
    )


def _training_rows(examples: DataFrame) -> DataFrame:
    return examples.filter(F.col("role") == "train")


def _run_regression(
    examples: DataFrame,
    smoothing: Mapping[str, float],
    numeric_cols: list[str],
    model_folder: str,
    places: int,
) -> DataFrame:
    model_store = VersionedFolder(examples.sparkSession, model_folder)
    with model_store.new_version() as path:
        encoded = TagRegression.fit(
            examples,
            F.col("role") == "train",
            "movie_id",
            smoothing,
            numeric_cols,
            path,
        )
    predictions = TagRegression.load(
        examples.sparkSession, model_store.current_path()
    ).predict_encoded(encoded)
    rounded = F.round("prediction", places).alias("prediction")
    return checkpoint(predictions.select("movie_id", "role", "label", rounded))


def _report_holdout_metric(
    predictions: DataFrame,
    name: str,
    baseline: object,
    metric: Callable[[Column], Column],
) -> None:
    results = predictions.filter(F.col("role") == "holdout").agg(
        F.count("*").alias("holdout_movies"),
        metric(F.col("prediction")).alias("model"),
        metric(F.lit(baseline)).alias("baseline"),
        F.lit(baseline).alias("baseline_guess"),
    )
    show_report(f"Holdout {name}", results)


def _root_mean_squared_error(guess: Column) -> Column:
    return F.sqrt(F.avg((guess - F.col("label")) ** 2))


def _capped_absolute_error(guess: Column) -> Column:
    return F.avg(F.least(F.abs(guess.cast("double") - F.col("label")), F.lit(50)))


def _hit_rate(guess: Column) -> Column:
    return F.avg(F.array_contains("label", guess).cast("int"))
