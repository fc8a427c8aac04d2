"""Publish the cleaned catalog and its ranking for downstream consumers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.plans.leaderboards import ranked_catalog
from reelscope.plans.recipes import movie_directors, movie_genres, with_decade
from reelscope.plans.vocabulary import total_rating_count
from reelscope.storage import files
from reelscope.storage.frames import write_table
from reelscope.storage.versions import VersionedFolder


def publish_catalog(movies: DataFrame, output_folder: str) -> dict[str, DataFrame]:
    """Publish `movies`, `movie_genres` and `movie_directors` atomically, each partitioned by decade.

    The bridge tables are derived from the written movies table, so cleaning runs once and they need no shuffle.
    """
    with VersionedFolder(movies.sparkSession, output_folder).new_version() as path:

        def write_partitioned(name: str, df: DataFrame) -> DataFrame:
            return write_table(df, files.join(path, name), partition_by=["decade"])

        # Rebalance to handle skew: coalesce the small early decades into few files and split the large recent ones.
        written_df = write_partitioned(
            "movies", with_decade(movies).hint("rebalance", "decade")
        )
        return {
            "movies": written_df,
            "movie_genres": write_partitioned(
                "movie_genres", with_decade(movie_genres(written_df))
            ),
            "movie_directors": write_partitioned(
                "movie_directors", with_decade(movie_directors(written_df))
            ),
        }


def summarize_partitions(tables: dict[str, DataFrame]) -> DataFrame:
    """Count the rows, distinct movies and votes in each partition of the published tables."""
    labeled_dfs = [
        df.select(F.lit(name).alias("table_name"), "decade", "movie_id", "rating_count")
        for name, df in tables.items()
    ]
    return (
        reduce(DataFrame.unionByName, labeled_dfs)
        .groupBy("table_name", "decade")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("movie_id").alias("movie_count"),
            total_rating_count(),
        )
    )


def export_ranking(movies: DataFrame, output_folder: str) -> DataFrame:
    """Publish the full catalog ranked from best to worst, as Parquet files whose names sort in rank order."""
    with VersionedFolder(movies.sparkSession, output_folder).new_version() as path:
        return write_table(ranked_catalog(movies), files.join(path, "ranking"))
