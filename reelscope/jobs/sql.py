"""Ad-hoc SQL over the cleaned catalog."""

from pyspark.sql import DataFrame

from reelscope.plans.recipes import catalog_tables
from reelscope.sources.reports import show_report
from reelscope.storage.scratch import checkpoint, materialize_to_scratch

DEFAULT_TITLE = "Who directs each genre"
DIRECTORS_BY_GENRE_SQL = """
WITH credits AS (
    SELECT genre, director,
           director = min(director) OVER (PARTITION BY movie_id, genre) AS stands_for_movie
    FROM movie_genres JOIN movie_directors USING (movie_id)
    GROUP BY movie_id, genre, director
),
directors AS (
    SELECT genre, director, count(*) AS movies, count_if(stands_for_movie) AS movies_counted_once
    FROM credits
    GROUP BY genre, director
)
SELECT genre,
       sum(movies_counted_once) AS movie_count,
       count(*) AS director_count,
       min(struct(-movies, director)).director AS top_director,
       max(movies) AS top_director_movies
FROM directors
GROUP BY genre
ORDER BY movie_count DESC, genre
"""


def register_views(movies: DataFrame) -> DataFrame:
    """Register `movies`, `movie_genres` and `movie_directors` as temporary views.

    Materializes the movies first so that queries do not rerun the cleaning, and returns the materialized DataFrame.
    """
    materialized_df = materialize_to_scratch(movies)
    for name, table in catalog_tables(materialized_df).items():
        table.createOrReplaceTempView(name)
    return materialized_df


def run_sql(
    movies: DataFrame, sql: str = DIRECTORS_BY_GENRE_SQL, title: str = DEFAULT_TITLE
) -> DataFrame:
    """Run a query once against the catalog views, print the first 20 rows and return the full result."""
    register_views(movies)
    result = checkpoint(movies.sparkSession.sql(sql))
    show_report(title, result)
    return result
