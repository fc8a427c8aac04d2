"""Main report: data quality for a folder of movie CSV files, plus six analyses of the cleaned movies."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.numbers import ratio
from reelscope.jobs.sql import register_views
from reelscope.operators import profiling
from reelscope.operators.cleaning import require_columns
from reelscope.operators.column_types import cast_columns, infer_column_types
from reelscope.plans import leaderboards, lift, trends, weighted
from reelscope.plans.recipes import clean_by_dropping
from reelscope.plans.vocabulary import MOVIE_COLUMNS, NUMERIC_COLUMNS
from reelscope.sources.csv_files import read_csv_records, text_schema
from reelscope.sources.csv_headers import read_header
from reelscope.sources.reports import Report, publish_reports, show_report
from reelscope.sources.tables import RAW_MOVIE_SCHEMA
from reelscope.storage.frames import create_local_df
from reelscope.storage.scratch import checkpoint

PREVIEW_COLUMNS = ("movie_id", "title", "year", "rating_score", "genres", "countries")
LIFT_TITLE = "Genres most over-represented in a country"


def run_catalog_report(
    spark: SparkSession, csv_folder: str, output_folder: str
) -> DataFrame:
    """Print and publish all reports, register the SQL views, and return the `build_quality_metrics` result."""
    records = read_movie_records(spark, csv_folder)
    # The files are parsed twice, for profiling and for cleaning. Everything else reads the materialized movies.
    movies = register_views(clean_records(records))
    reports = publish_reports(
        [*build_quality_reports(records, movies), *build_analysis_reports(movies)],
        output_folder,
    )
    return build_quality_metrics(reports)


def run_lift_report(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Print and return only the country-genre pairs ranked by lift."""
    pairs = checkpoint(
        lift.tag_pair_lift(clean_records(read_movie_records(spark, csv_folder)))
    )
    show_report(LIFT_TITLE, pairs)
    return pairs


def read_movie_header(spark: SparkSession, csv_folder: str) -> list[str]:
    """Read and validate the CSV column names. Movie columns may be in any order, and extra columns are allowed."""
    columns = read_header(spark, csv_folder) or RAW_MOVIE_SCHEMA.names
    require_columns(create_local_df(spark, [], text_schema(columns)), MOVIE_COLUMNS)
    return columns


def read_movie_records(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Read the CSV records with all columns as strings."""
    return read_csv_records(spark, csv_folder, read_movie_header(spark, csv_folder))


def clean_records(records: DataFrame) -> DataFrame:
    """Apply `clean_by_dropping`. Only key columns are cast first, so an unparseable year does not drop the row."""
    key_types = {
        name: "bigint" for name in ("row_no", "movie_id") if name in records.columns
    }
    return clean_by_dropping(cast_columns(records, key_types))


def build_quality_reports(records: DataFrame, movies: DataFrame) -> list[Report]:
    profile = checkpoint(infer_column_types(records))
    raw_count = sum(
        profile.select(
            "null_count", "whole_count", "decimal_count", "text_count"
        ).first()
    )
    clean_count = movies.count()
    counts = [
        ("raw", raw_count),
        ("clean", clean_count),
        ("removed", raw_count - clean_count),
    ]
    row_counts = create_local_df(
        records.sparkSession, counts, "stage string, row_count bigint"
    )
    missing_df = profile.select(
        "column_name",
        (F.col("null_count") + F.col("blank_count")).alias("missing_count"),
    )
    missing_df = missing_df.withColumn(
        "missing_ratio", ratio("missing_count", F.lit(raw_count))
    )
    column_count = len(records.columns)
    return [
        Report("schema", "Schema", profile, column_count),
        Report(
            "preview", "First five records", profiling.preview(records, PREVIEW_COLUMNS)
        ),
        Report("missing", "Missing values", missing_df, column_count),
        Report("row_counts", "Rows before and after cleaning", row_counts),
        Report(
            "numeric_summary",
            "Numeric columns",
            profiling.numeric_summary(movies, NUMERIC_COLUMNS),
        ),
        Report(
            "top_values",
            "Ten commonest lists",
            profiling.top_values(movies, ["genres", "countries"]),
        ),
    ]


def build_analysis_reports(movies: DataFrame) -> list[Report]:
    return [
        Report(
            "tag_leaderboard", "Best-rated genres", leaderboards.tag_leaderboard(movies)
        ),
        Report(
            "creator_leaderboard",
            "Best-rated directors",
            leaderboards.creator_leaderboard(movies),
        ),
        Report(
            "recent_year_trend",
            "The latest twenty years",
            trends.recent_year_trend(movies),
        ),
        Report(
            "top_tags_per_period",
            "Commonest genres by decade",
            trends.top_tags_per_period(movies),
            30,
        ),
        Report(
            "weighted_rating_top",
            "Best movies by weighted score",
            weighted.weighted_rating_top(movies),
        ),
        Report("tag_pair_lift", LIFT_TITLE, lift.tag_pair_lift(movies)),
    ]


def build_quality_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the quality report metrics into one long-format table of `section`, `item` and `value`."""
    sections = [
        reports["row_counts"].select(F.lit("rows"), "stage", "row_count"),
        reports["missing"].select(F.lit("missing"), "column_name", "missing_count"),
        reports["numeric_summary"].unpivot(
            "statistic", list(NUMERIC_COLUMNS), "item", "value"
        ),
        reports["top_values"].select(
            F.concat(F.lit("top_"), "column_name"), "value", "count"
        ),
    ]
    return reduce(DataFrame.union, sections).toDF("section", "item", "value")
