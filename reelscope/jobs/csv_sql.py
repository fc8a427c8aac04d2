"""Run ad hoc SQL over a folder of movie CSV files and save the loaded table."""

from pyspark.sql import DataFrame, SparkSession

from reelscope.jobs.catalog_report import clean_records, read_movie_header
from reelscope.jobs.sql import run_sql
from reelscope.operators.column_types import apply_schema
from reelscope.sources.csv_files import read_numbered_records
from reelscope.sources.tables import RAW_MOVIE_SCHEMA
from reelscope.storage import files
from reelscope.storage.scratch import materialize_to_scratch
from reelscope.storage.versions import VersionedFolder

DEFAULT_TITLE = "Movies, genres, directors and debuts by year"
YEARLY_SUMMARY_SQL = """
WITH debuts AS (
    SELECT min(year) AS year FROM movie_directors WHERE year IS NOT NULL GROUP BY director
),
things AS (
    SELECT year, 'movie' AS kind FROM movies
    UNION ALL SELECT year, 'genre' FROM movie_genres GROUP BY year, genre
    UNION ALL SELECT year, 'director' FROM movie_directors GROUP BY year, director
    UNION ALL SELECT year, 'debut' FROM debuts
)
SELECT year,
       count_if(kind = 'movie') AS movie_count,
       count_if(kind = 'genre') AS genre_count,
       count_if(kind = 'director') AS director_count,
       count_if(kind = 'debut') AS debut_count
FROM things
GROUP BY year
ORDER BY year DESC
"""


def run_csv_sql(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    sql: str = YEARLY_SUMMARY_SQL,
    title: str = DEFAULT_TITLE,
) -> DataFrame:
    """Load the files, query the three cleaned movie views, print the first 20 rows and return the full result.

    The raw records are published as `raw_movies`, so other jobs can use `output_folder` as their data
    directory. `row_no` is assigned by file path and position, overriding any value in the files.
    """
    records = materialize_to_scratch(
        read_numbered_records(spark, csv_folder, read_movie_header(spark, csv_folder))
    )
    extra_cols = [
        name for name in records.columns if name not in RAW_MOVIE_SCHEMA.names
    ]
    with VersionedFolder(spark, output_folder).new_version() as path:
        raw_df = apply_schema(records, RAW_MOVIE_SCHEMA).select(
            *RAW_MOVIE_SCHEMA.names, *[f"`{name}`" for name in extra_cols]
        )
        raw_df.write.parquet(files.join(path, "raw_movies.parquet"))
    return run_sql(clean_records(records), sql, title)
