"""Test fitted models against reference solutions and evaluate predictions on holdout data."""

import math
from collections import Counter, defaultdict
from statistics import fmean, median_low

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscope.models import director_clusters, imputation
from reelscope.models.rating_prior import fit_rating_prior
from reelscope.models.year_effects import year_adjusted_director_scores
from reelscope.queries import inputs, learned
from reelscope.storage.frames import create_local_df
from tests.helpers import (
    EXCLUDED_DIRECTORS,
    EXCLUDED_GENRES,
    Catalog,
    clean_rows,
    deduplicate_rows,
    raw_movies,
    parse_tags,
    collect_tuples,
)


def make_scored_movies(spark, scores, votes):
    return raw_movies(
        spark,
        *[
            {"rating_score": float(s), "rating_count": int(v)}
            for s, v in zip(scores, votes)
        ],
    )


def max_likelihood_prior(scores, votes):
    def fit(prior_votes):
        weights = votes / (votes + prior_votes)
        prior_mean = np.average(scores, weights=weights)
        variance = np.mean(weights * (scores - prior_mean) ** 2)
        return (
            np.log(weights).mean() - np.log(variance),
            prior_mean,
            prior_votes,
            variance,
        )

    return max(map(fit, [0, *np.geomspace(1e-3, 1e6, 6000)]))[1:]


def filter_by_role(rows, role):
    return [row for row in rows if row.role == role]


def test_fitted_prior_maximizes_likelihood(spark, catalog):
    movies = [
        movie
        for movie in clean_rows(catalog.raw, keep_null_id=True)
        if (movie["rating_count"] or 0) > 0
    ]
    scores, votes = (
        np.array([movie[column] for movie in movies])
        for column in ("rating_score", "rating_count")
    )
    (result,) = collect_tuples(learned.fit_rating_prior(spark, catalog.folder))
    assert result[0] == len(movies)
    assert result[1:] == pytest.approx(max_likelihood_prior(scores, votes), rel=0.005)


def test_fitted_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(3)
    votes = np.geomspace(1, 5000, 8000).astype(int)
    scores = rng.normal(6.5, np.sqrt(0.4 * (1 + 20 / votes)))
    assert fit_rating_prior(make_scored_movies(spark, scores, votes)).first()[
        1:
    ] == pytest.approx((6.5, 20, 0.4), rel=0.1)


@pytest.mark.parametrize(
    ("scores", "votes", "expected"),
    [
        ([7.1, 7.1, 7.1], [1, 5, 9], (None, None, None)),
        ([6, 7, 9], [4, 4, 4], (None, None, None)),
        ([2, 12, 6.99, 7.01], [1, 1, 100, 100], (None, None, None)),
        ([7, 7, 5, 9], [1, 1, 100, 100], (7, 0, 2)),
    ],
    ids=["equal scores", "equal votes", "pure noise", "no noise"],
)
def test_fitted_prior_edge_cases(spark, scores, votes, expected):
    assert fit_rating_prior(make_scored_movies(spark, scores, votes)).first()[
        1:
    ] == pytest.approx(expected)


def test_adjusted_scores_match_closed_form_ridge_solution(spark, catalog):
    movies = [
        m
        for m in clean_rows(catalog.raw)
        if m["year"] is not None and parse_tags(m["directors"], EXCLUDED_DIRECTORS)
    ]
    lead_directors = [
        parse_tags(movie["directors"], EXCLUDED_DIRECTORS)[0] for movie in movies
    ]
    mean_score = fmean(movie["rating_score"] for movie in movies)
    feature_index = {
        key: i
        for i, key in enumerate({*lead_directors, *(movie["year"] for movie in movies)})
    }
    gram = 5 * np.eye(len(feature_index))
    rhs = np.zeros(len(feature_index))
    for director, movie in zip(lead_directors, movies):
        indices = [feature_index[director], feature_index[movie["year"]]]
        gram[np.ix_(indices, indices)] += 1
        rhs[indices] += movie["rating_score"] - mean_score
    effects = np.linalg.solve(gram, rhs)

    result = collect_tuples(
        learned.year_adjusted_director_scores(spark, catalog.folder)
    )
    assert sorted(row[:2] for row in result) == sorted(Counter(lead_directors).items())
    assert [row[2] for row in result] == pytest.approx(
        [mean_score + effects[feature_index[row[0]]] for row in result], abs=1e-4
    )


def test_score_predictions_beat_mean_baseline_on_holdout(spark, sample_dir, capsys):
    result = learned.predict_missing_scores(spark, sample_dir).collect()
    train_mean = fmean(row.rating_score for row in filter_by_role(result, "train"))
    holdout = filter_by_role(result, "holdout")
    model_rmse = math.sqrt(
        fmean((row.predicted_score - row.rating_score) ** 2 for row in holdout)
    )
    baseline_rmse = math.sqrt(
        fmean((train_mean - row.rating_score) ** 2 for row in holdout)
    )
    assert model_rmse <= 0.9 * baseline_rmse
    stdout = capsys.readouterr().out
    assert str(model_rmse)[:6] in stdout and str(baseline_rmse)[:6] in stdout


def test_year_predictions_beat_median_baseline_on_holdout(spark, sample_dir):
    result = learned.predict_missing_years(spark, sample_dir).collect()
    train_median = median_low(row.year for row in filter_by_role(result, "train"))
    holdout = filter_by_role(result, "holdout")
    model_capped_mae = fmean(
        min(abs(row.predicted_year - row.year), 50) for row in holdout
    )
    assert model_capped_mae <= 0.85 * fmean(
        min(abs(train_median - row.year), 50) for row in holdout
    )


def test_genre_predictions_beat_most_frequent_baseline_on_holdout(spark, sample_dir):
    genres_by_id = {
        m["movie_id"]: parse_tags(m["genres"], EXCLUDED_GENRES)
        for m in deduplicate_rows(Catalog.read(sample_dir).raw)
    }
    result = learned.predict_missing_genres(spark, sample_dir).collect()
    train_counts = Counter(
        genre
        for row in filter_by_role(result, "train")
        for genre in genres_by_id[row.movie_id]
    )
    holdout = filter_by_role(result, "holdout")
    model_accuracy = fmean(
        row.predicted_genre in genres_by_id[row.movie_id] for row in holdout
    )
    assert model_accuracy >= 0.2 + fmean(
        max(train_counts, key=train_counts.get) in genres_by_id[row.movie_id]
        for row in holdout
    )
    assert {row.predicted_genre for row in result} <= set(train_counts)
    assert all(
        (row.role == "missing") == (not genres_by_id[row.movie_id]) for row in result
    )


@pytest.mark.parametrize(
    ("predict", "column", "other_value"),
    [
        (imputation.predict_missing_scores, "rating_score", 1.0),
        (imputation.predict_missing_years, "year", 1900.0),
        (imputation.predict_missing_genres, "genres", "Never Seen"),
    ],
)
def test_predicts_all_edge_case_movies_without_holdout_leakage(
    spark, odd_dir, tmp_path, predict, column, other_value
):
    raw_df = inputs.raw_movies(spark, odd_dir)
    altered_df = raw_df.withColumn(
        column, F.when(F.col("movie_id") % 5 == 0, other_value).otherwise(F.col(column))
    )
    result, altered_result = (
        predict(df, str(tmp_path)).collect() for df in (raw_df, altered_df)
    )

    predictions = {row.movie_id: row[-1] for row in result}
    assert len(predictions) == len(result) and None not in predictions
    assert all(
        isinstance(value, str) or math.isfinite(value) for value in predictions.values()
    )
    assert {row.role for row in result if row.movie_id % 5 == 0} == {
        "holdout",
        "missing",
    }
    assert {row.role for row in result if row.movie_id % 5 != 0} == {"train", "missing"}
    assert {row.movie_id: row[-1] for row in altered_result} == predictions


def test_imputation_handles_tiny_training_set(spark, tmp_path):
    movies_df = raw_movies(
        spark,
        {"genres": "Drama", "summary": "sea", "rating_score": 6.0},
        {"genres": "Drama", "summary": "...", "year": 2010.0},
        {"year": None, "rating_score": None, "summary": "war"},
    )
    model_dir = str(tmp_path)
    assert (
        6
        <= imputation.predict_missing_scores(movies_df, model_dir)
        .filter("movie_id = 3")
        .first()[-1]
        <= 7
    )
    assert (
        2000
        <= imputation.predict_missing_years(movies_df, model_dir)
        .filter("movie_id = 3")
        .first()[-1]
        <= 2010
    )
    assert (
        imputation.predict_missing_genres(movies_df, model_dir)
        .filter("movie_id = 3")
        .first()[-1]
        == "Drama"
    )


def test_genre_model_learns_rare_classes(spark, tmp_path):
    common_movie = {"genres": "Big", "summary": "city night"}
    rare_movie = {"genres": "Rare", "summary": "comet orbit"}
    other_movies = [
        {"genres": f"Other {i}", "summary": f"word{i}"}
        for i in range(300)
        for _ in range(30)
    ]
    predictions_df = imputation.predict_missing_genres(
        raw_movies(spark, *[rare_movie] * 25, *[common_movie] * 6000, *other_movies),
        tmp_path,
    )
    predicted_genres = [row.predicted_genre for row in sorted(predictions_df.collect())]
    assert predicted_genres == ["Rare"] * 25 + ["Big"] * 6000 + [
        movie["genres"] for movie in other_movies
    ]


def test_adjusted_scores_handle_high_cardinality_years(spark):
    exprs = [
        "int(id) AS year",
        "string(id % 2) AS directors",
        "6D + id % 2 * 2 AS rating_score",
    ]
    movies_df = spark.range(110_000).selectExpr(*exprs)
    scores = sorted(collect_tuples(year_adjusted_director_scores(movies_df)))
    assert scores == [
        ("0", 55_000, pytest.approx(6, abs=1e-3)),
        ("1", 55_000, pytest.approx(8, abs=1e-3)),
    ]


@pytest.mark.parametrize(
    ("n_big", "n_rare", "used"), [(800, 18, 8), (100, 4, 8), (1, 2, 3)]
)
def test_every_cluster_is_used_even_if_one_profile_dominates(
    spark, n_big, n_rare, used
):
    genres = ["Big"] * n_big + [f"Rare {i // 2}" for i in range(n_rare)]
    rows = [(f"D{i}", genre) for i, genre in enumerate(genres)]
    movies_df = create_local_df(spark, rows * 5, "directors string, genres string")
    members = director_clusters.cluster_directors(movies_df).members.collect()
    assert (
        len(members) == len(genres) and len({row.cluster_id for row in members}) == used
    )
    total_sum_of_squares = len(genres) - sum(
        n**2 for n in Counter(genres).values()
    ) / len(genres)
    assert sum(row.distance**2 for row in members) <= 0.75 * total_sum_of_squares


def test_clusters_are_compact_and_report_distance_to_centroid(spark, catalog, capsys):
    genres_by_director = defaultdict(list)
    for movie in clean_rows(catalog.raw):
        genres = parse_tags(movie["genres"], EXCLUDED_GENRES)
        for director in (
            parse_tags(movie["directors"], EXCLUDED_DIRECTORS) if genres else []
        ):
            genres_by_director[director].append(genres)
    result = learned.cluster_directors(spark, catalog.folder).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (d, len(genre_lists))
        for d, genre_lists in genres_by_director.items()
        if len(genre_lists) >= 5
    )

    all_genres = sorted(
        {
            genre
            for genre_lists in genres_by_director.values()
            for genres in genre_lists
            for genre in genres
        }
    )
    profiles = np.array(
        [
            [
                fmean(g in genres for genres in genres_by_director[row[0]])
                for g in all_genres
            ]
            for row in result
        ]
    )
    labels = np.array([row.cluster_id for row in result])
    assert set(labels) == set(range(8))
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(8)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert [row.distance for row in result] == pytest.approx(
        assigned_distances, abs=1e-7
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert (assigned_distances**2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert "mean_profile" in capsys.readouterr().out
