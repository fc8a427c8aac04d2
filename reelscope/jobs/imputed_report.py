"""Alternative report that parses line-based CSV permissively, imputes missing years and keeps duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import profiling
from reelscope.operators.cleaning import require_columns, truncated_median
from reelscope.operators.column_types import apply_schema, infer_column_types
from reelscope.operators.joins import attach_global_stats
from reelscope.plans import leaderboards, trends
from reelscope.plans.recipes import clean_with_fill_year
from reelscope.plans.vocabulary import MOVIE_COLUMNS
from reelscope.sources.csv_headers import validate_headers, read_header
from reelscope.sources.csv_lines import read_line_records
from reelscope.sources.reports import Report, publish_reports
from reelscope.sources.tables import MOVIE_SCHEMA
from reelscope.storage.scratch import materialize_to_scratch

SUMMARY_COLUMNS = ("rating_score", "year")


def run_imputed_report(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Print and publish all reports, and return the quality metrics with one row per column.

    `columns` specifies the field order. If omitted, every file must start with the same header. The median
    year is computed once, so it is consistent across reports. The cleaned rows are registered as the `movies` view.
    """
    col_names = columns or read_header(spark, csv_folder) or MOVIE_SCHEMA.names
    records = read_line_records(
        spark,
        csv_folder,
        col_names,
        [] if columns else validate_headers(spark, csv_folder, col_names),
    )
    require_columns(records, MOVIE_COLUMNS)
    records = materialize_to_scratch(records)
    raw_df = apply_schema(records, MOVIE_SCHEMA)
    median_year = truncated_median(raw_df, "year")
    movies = clean_with_fill_year(raw_df, median_year)
    movies.createOrReplaceTempView("movies")

    inferred_types = infer_column_types(records).select(
        "column_name", "data_type", "numeric_type", "text_count"
    )
    schema_report = Report("schema", "Schema", inferred_types, len(col_names))
    reports = publish_reports(
        [
            schema_report,
            *build_quality_reports(raw_df, movies, median_year),
            *build_analysis_reports(movies),
        ],
        output_folder,
    )
    columns = reports["missing"].join(reports["statistics"], "column_name", "left")
    return attach_global_stats(columns, reports["cleaning"]).select(
        "column_name",
        "raw_rows",
        "clean_rows",
        "missing_count",
        F.when(F.col("column_name") == "year", F.col("median_year")).alias(
            "fill_value"
        ),
        "mean",
        "stddev",
        F.col("min").alias("min_value"),
        F.col("max").alias("max_value"),
    )


def build_quality_reports(
    raw_df: DataFrame, movies: DataFrame, median_year: float | None
) -> list[Report]:
    missing_df = profiling.missing_profile(raw_df).select(
        "column_name",
        F.col("strict_count").alias("missing_count"),
        F.col("strict_percent").alias("missing"),
    )
    cleaning_stats = movies.agg(
        F.lit(raw_df.count()).cast("bigint").alias("raw_rows"),
        F.count("*").alias("clean_rows"),
        F.lit(median_year).try_cast("int").alias("median_year"),
    )
    return [
        Report("preview", "First five records", profiling.preview(raw_df)),
        Report("missing", "Missing values", missing_df, len(raw_df.columns)),
        Report(
            "cleaning",
            "Rows before and after cleaning, and the median year",
            cleaning_stats,
        ),
        Report(
            "statistics",
            "Scores and years",
            profiling.column_statistics(movies, SUMMARY_COLUMNS),
        ),
    ]


def build_analysis_reports(movies: DataFrame) -> list[Report]:
    return [
        Report(
            "tag_distribution",
            "Movies and mean score by genre",
            leaderboards.tag_distribution(movies),
        ),
        Report("top_rated", "Ten highest scores", leaderboards.top_rated(movies)),
        Report(
            "year_trend", "Movies and mean score by year", trends.year_trend(movies)
        ),
        Report(
            "top_items_per_tag",
            "Three best movies of each genre",
            leaderboards.top_items_per_tag(movies),
        ),
    ]
