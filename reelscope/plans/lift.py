"""Co-occurrence and association analyses for countries, genres and directors.

Lift is a genre's share within a country, or within a director's work, divided by its share overall.
A lift of 2 means that the genre is twice as common there. Movies with a null id are excluded.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.exact import add_sums
from reelscope.functions.numbers import ratio
from reelscope.functions.tags import distinct_tags, prefixed_tags
from reelscope.operators.association import Crosstab
from reelscope.operators.duplicates import dedup_by_key
from reelscope.operators.itemsets import association_rules
from reelscope.operators.joins import join_lookup
from reelscope.operators.ordering import top_k
from reelscope.operators.similar_sets import most_similar
from reelscope.plans.recipes import filter_valid_years, drop_null_ids
from reelscope.plans.vocabulary import (
    COUNTRIES,
    DIRECTORS,
    GENRES,
    KNOWN_COUNTRIES,
    any_column_names,
    avg_rating_from_sum,
    movie_count,
    score_sum,
)
from reelscope.storage.scratch import checkpoint

COUNTRY_BY_GENRE = Crosstab(COUNTRIES, GENRES)
COUNTRY_BY_GENRE_PER_DECADE = Crosstab(COUNTRIES, GENRES, by=("decade",))


def cooccurrence_with_totals(
    movies: DataFrame, table: Crosstab = COUNTRY_BY_GENRE, min_pair: int | None = None
) -> DataFrame:
    """Return the non-empty crosstab cells with the full table's row, column and grand totals.

    If `min_pair` is set, only cells with at least that count are returned.
    """
    return table.with_totals(table.counts(drop_null_ids(movies)), min_pair)


@any_column_names
def tag_pair_lift(
    movies: DataFrame,
    table: Crosstab = COUNTRY_BY_GENRE,
    min_left: int = 500,
    min_right: int = 300,
    min_pair: int = 50,
    k: int | None = 20,
) -> DataFrame:
    """Return the `k` pairs with the highest rounded lift.

    The minimum support thresholds exclude pairs whose lift is based on too few movies. They apply after
    the totals are computed, so excluding one pair never changes another's metrics.
    """
    cells = cooccurrence_with_totals(movies, table).filter(
        table.is_supported(min_left, min_right, min_pair)
    )
    lift_cols = table.lift_columns(rounded=True)
    return top_k(
        cells.withColumns(lift_cols).select(*table.keys, "cnt", *lift_cols),
        [F.desc("lift"), *table.keys],
        k,
    )


def tag_pair_lift_unrounded(
    movies: DataFrame,
    min_left: int = 500,
    min_right: int = 300,
    min_pair: int = 50,
    k: int | None = 20,
) -> DataFrame:
    """Like `tag_pair_lift`, but rank by exact lift, include marginal totals and trim Unicode whitespace from tags."""
    table = Crosstab(
        replace(COUNTRIES, unicode_trim=True), replace(GENRES, unicode_trim=True)
    )
    cells = cooccurrence_with_totals(movies, table).filter(
        table.is_supported(min_left, min_right, min_pair)
    )
    lift_df = cells.withColumns(
        {**table.lift_columns(), "_exact_lift": table.lift_sort_key()}
    )
    return top_k(lift_df, [F.desc("_exact_lift"), *table.keys], k).drop(
        "total_cnt", "_exact_lift"
    )


def significant_lift(
    movies: DataFrame, min_z: float = 3, min_expected: float = 5
) -> DataFrame:
    """Return the pairs whose lift differs significantly from 1, with an absolute z-score of at least `min_z`.

    This replaces fixed support thresholds, which miss real associations in small countries and admit noise
    in large ones. The normal approximation is unreliable below an expected count of `min_expected`.
    """
    table = COUNTRY_BY_GENRE
    cells = cooccurrence_with_totals(movies).select(
        *table.keys,
        "cnt",
        table.expected_count().alias("expected"),
        table.lift_columns()["lift"].alias("lift"),
        table.adjusted_residual().alias("z_score"),
    )
    return cells.filter(
        (F.col("expected") >= min_expected) & (F.abs("z_score") >= min_z)
    )


def lift_by_decade(
    movies: DataFrame, min_left: int = 50, min_right: int = 30, min_pair: int = 5
) -> DataFrame:
    """Compute lift independently within each decade, for country-genre pairs that meet the support thresholds."""
    table = COUNTRY_BY_GENRE_PER_DECADE
    cells = cooccurrence_with_totals(filter_valid_years(movies), table)
    lift_cols = table.lift_columns()
    supported = cells.filter(table.is_supported(min_left, min_right, min_pair))
    return supported.withColumns(lift_cols).select(*table.keys, "cnt", *lift_cols)


def director_signature_genres(movies: DataFrame, min_pair: int = 5) -> DataFrame:
    """Return each director's highest-lift genre, among those in which they made at least `min_pair` movies."""
    table = Crosstab(DIRECTORS, GENRES)
    cells = cooccurrence_with_totals(movies, table, min_pair)
    # For a given director, lift is proportional to this ratio, and a single division preserves exact ties.
    top_genres = dedup_by_key(
        cells, ["director"], [ratio("cnt", "genre_cnt").desc(), "genre"]
    )
    return top_genres.withColumn("lift", table.lift_columns()["lift"]).drop("total_cnt")


def country_genre_independence(movies: DataFrame) -> DataFrame:
    """Measure the association between country and genre per decade, as `cramers_v` from 0 (independent) to 1."""
    table = COUNTRY_BY_GENRE_PER_DECADE
    return table.independence(table.counts(filter_valid_years(drop_null_ids(movies))))


def coproduction_pairs(movies: DataFrame) -> DataFrame:
    """Return co-producing country pairs with their movie count, mean score and Jaccard similarity.

    Movies are pre-aggregated by country set, so each set is exploded once rather than once per movie.
    """
    countries = F.sort_array(distinct_tags(KNOWN_COUNTRIES)).alias("countries")
    country_sets = checkpoint(
        drop_null_ids(movies).groupBy(countries).agg(movie_count(), score_sum())
    )
    totals = (
        country_sets.withColumn("country", F.explode("countries"))
        .groupBy("country")
        .agg(F.sum("movie_count"))
    )
    pairs = (
        country_sets.select("*", F.posexplode("countries").alias("index", "country_a"))
        .withColumn(
            "country_b",
            F.explode(F.slice("countries", F.col("index") + 2, F.size("countries"))),
        )
        .groupBy("country_a", "country_b")
        .agg(
            F.sum("movie_count").alias("movie_count"),
            add_sums("score_sum").alias("score_sum"),
        )
    )
    pairs = join_lookup(pairs, totals.toDF("country_a", "count_a"), ["country_a"])
    pairs = join_lookup(pairs, totals.toDF("country_b", "count_b"), ["country_b"])
    union_size = F.col("count_a") + F.col("count_b") - F.col("movie_count")
    return pairs.select(
        "country_a",
        "country_b",
        "movie_count",
        avg_rating_from_sum(),
        ratio("movie_count", union_size).alias("jaccard"),
    )


def tag_association_rules(
    movies: DataFrame,
    min_count: int = 5,
    min_share: float = 0.001,
    min_confidence: float = 0.25,
) -> DataFrame:
    """Mine association rules that predict a genre from countries and other genres, such as `country:A/genre:War`."""
    counts = (
        drop_null_ids(movies)
        .groupBy("countries", "genres")
        .agg(F.count("*").alias("cnt"))
    )
    tags = F.sort_array(F.concat(prefixed_tags(COUNTRIES), prefixed_tags(GENRES)))
    rules = association_rules(
        counts.select(tags.alias("tags"), "cnt"), min_count, min_share, min_confidence
    )
    return rules.filter(F.col("consequent").startswith(f"{GENRES.name}:")).select(
        F.array_join("antecedent", "/").alias("antecedent"),
        "consequent",
        F.col("cnt").alias("movie_count"),
        "confidence",
        "lift",
    )


def similar_movies(movies: DataFrame, k: int = 5) -> DataFrame:
    """Return each movie's `k` nearest neighbors by Jaccard similarity of genres, countries and directors."""
    tags = F.concat(*map(prefixed_tags, (GENRES, KNOWN_COUNTRIES, DIRECTORS)))
    return most_similar(drop_null_ids(movies), "movie_id", tags, k)
