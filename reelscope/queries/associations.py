"""Tag co-occurrence and association queries over the exported catalog."""

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators.tags import explode_pairs
from reelscope.plans import lift
from reelscope.plans.vocabulary import COUNTRIES, GENRES
from reelscope.queries.inputs import (
    AVG_RATING_SQL,
    CATALOG_CTES,
    COUNTRIES_SQL,
    DIRECTORS_SQL,
    GENRES_SQL,
    identified_movies,
    rounded_sql,
    tags_sql,
)


def cooccurrence_ctes(
    source: str, by: str = "", countries: str = COUNTRIES_SQL, genres: str = GENRES_SQL
) -> str:
    """Build the `pairs` and `cells` CTEs for the country-genre contingency table of `source`, with totals."""
    keys = f"{by}, " if by else ""
    return f"""
pairs AS (
    SELECT DISTINCT {keys}movie_id, country, genre
    FROM (SELECT *, unnest({genres}) AS genre FROM (SELECT *, unnest({countries}) AS country FROM {source}))
),
cells AS (
    SELECT {keys}country, genre, count(*) AS cnt,
           CAST(sum(count(*)) OVER (PARTITION BY {keys}country) AS BIGINT) AS country_cnt,
           CAST(sum(count(*)) OVER (PARTITION BY {keys}genre) AS BIGINT) AS genre_cnt,
           CAST(sum(count(*)) OVER (PARTITION BY {keys}true) AS BIGINT) AS total_cnt
    FROM pairs GROUP BY {keys}country, genre
)"""


LIFT_SQL = "(cnt * total_cnt) / (country_cnt * genre_cnt)"
_SHARES = f"cnt / country_cnt AS country_share, genre_cnt / total_cnt AS global_share, {LIFT_SQL} AS lift"
_TOP_CELLS = """
FROM cells WHERE country_cnt >= 500 AND genre_cnt >= 300 AND cnt >= 50
ORDER BY lift DESC, country, genre LIMIT 20"""
ROUNDED_TOP_CELLS_SQL = f"""
SELECT country, genre, cnt,
       {rounded_sql("cnt", "country_cnt", 4)} AS country_share,
       {rounded_sql("genre_cnt", "total_cnt", 4)} AS global_share,
       {rounded_sql("cnt * total_cnt", "country_cnt * genre_cnt", 2)} AS lift
{_TOP_CELLS}"""


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct country-genre pairs for each movie."""
    pairs = explode_pairs(identified_movies(spark, data_dir), COUNTRIES, GENRES)
    return pairs.select("movie_id", "country", "genre")


DISTINCT_PAIRS_SQL = (
    f"WITH {CATALOG_CTES}, {cooccurrence_ctes('identified')} SELECT * FROM pairs"
)


def cooccurrence_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie counts by country and genre, with marginal and grand totals."""
    return lift.cooccurrence_with_totals(identified_movies(spark, data_dir))


COOCCURRENCE_WITH_TOTALS_SQL = (
    f"WITH {CATALOG_CTES}, {cooccurrence_ctes('identified')} SELECT * FROM cells"
)


def tag_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 country-genre pairs by lift among those meeting the minimum support thresholds."""
    return lift.tag_pair_lift(identified_movies(spark, data_dir))


TAG_PAIR_LIFT_SQL = (
    f"WITH {CATALOG_CTES}, {cooccurrence_ctes('identified')} {ROUNDED_TOP_CELLS_SQL}"
)


def tag_pair_lift_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded lift ranking with totals, trimming all leading and trailing whitespace from tags."""
    return lift.tag_pair_lift_unrounded(identified_movies(spark, data_dir))


_STRIPPED = r"regexp_replace(t, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"
_STRIPPED_TAGS = [
    tags.replace("trim(t, ' ')", _STRIPPED) for tags in (COUNTRIES_SQL, GENRES_SQL)
]
TAG_PAIR_LIFT_UNROUNDED_SQL = f"""
WITH {CATALOG_CTES}, {cooccurrence_ctes("identified", "", *_STRIPPED_TAGS)}
SELECT country, genre, cnt, country_cnt, genre_cnt, {_SHARES} {_TOP_CELLS}"""


def significant_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country-genre pairs that co-occur significantly more or less often than expected by chance."""
    return lift.significant_lift(identified_movies(spark, data_dir))


SIGNIFICANT_LIFT_SQL = f"""
WITH {CATALOG_CTES}, {cooccurrence_ctes("identified")}
SELECT country, genre, cnt, country_cnt * genre_cnt / total_cnt AS expected, {LIFT_SQL} AS lift,
       (cnt - expected) / nullif(sqrt(expected * (1 - country_cnt / total_cnt) * (1 - genre_cnt / total_cnt)), 0)
           AS z_score
FROM cells WHERE expected >= 5 AND abs(z_score) >= 3"""


def lift_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute country-genre lift within each decade."""
    return lift.lift_by_decade(identified_movies(spark, data_dir))


LIFT_BY_DECADE_SQL = f"""
WITH {CATALOG_CTES}, {cooccurrence_ctes("dated", "decade")}
SELECT decade, country, genre, cnt, {_SHARES}
FROM cells WHERE country_cnt >= 50 AND genre_cnt >= 30 AND cnt >= 5"""


def director_signature_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre with the highest lift for each director."""
    return lift.director_signature_genres(identified_movies(spark, data_dir))


DIRECTOR_SIGNATURE_GENRES_SQL = f"""
WITH {CATALOG_CTES},
cells AS (
    SELECT director, genre, count(DISTINCT movie_id) AS cnt,
           CAST(sum(cnt) OVER (PARTITION BY director) AS BIGINT) AS director_cnt,
           CAST(sum(cnt) OVER (PARTITION BY genre) AS BIGINT) AS genre_cnt,
           sum(cnt) OVER () AS total_cnt
    FROM (SELECT *, unnest({GENRES_SQL}) AS genre
          FROM (SELECT *, unnest({DIRECTORS_SQL}) AS director FROM identified))
    GROUP BY director, genre
)
SELECT director, genre, cnt, director_cnt, genre_cnt, (cnt * total_cnt) / (director_cnt * genre_cnt) AS lift
FROM cells WHERE cnt >= 5
QUALIFY row_number() OVER (PARTITION BY director ORDER BY lift DESC, genre) = 1"""


def country_genre_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chi-square and Cramér's V for each decade's country-genre contingency table."""
    return lift.country_genre_independence(identified_movies(spark, data_dir))


COUNTRY_GENRE_INDEPENDENCE_SQL = f"""
WITH {CATALOG_CTES}, {cooccurrence_ctes("dated", "decade")},
tables AS (
    SELECT decade, count(DISTINCT country) AS country_count, count(DISTINCT genre) AS genre_count, total_cnt,
           CASE WHEN least(country_count, genre_count) > 1
                THEN greatest(total_cnt * (sum(cnt * cnt / (country_cnt * genre_cnt)) - 1), 0)
           END AS chi_square
    FROM cells GROUP BY decade, total_cnt
)
SELECT *, sqrt(chi_square / (total_cnt * (least(country_count, genre_count) - 1))) AS cramers_v FROM tables"""


def coproduction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count, mean score and Jaccard similarity for each pair of co-producing countries."""
    return lift.coproduction_pairs(identified_movies(spark, data_dir))


COPRODUCTION_PAIRS_SQL = f"""
WITH {CATALOG_CTES},
made AS (
    SELECT movie_id, rating_score, country, count(*) OVER (PARTITION BY country) AS output
    FROM (SELECT *, unnest(list_distinct({tags_sql("countries", "未知国家")})) AS country FROM identified)
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS movie_count, {AVG_RATING_SQL} AS avg_rating,
       count(*) / (a.output + b.output - count(*)) AS jaccard
FROM made a JOIN made b USING (movie_id, rating_score)
WHERE a.country < b.country
GROUP BY a.country, b.country, a.output, b.output"""


def tag_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules that predict a genre from a set of countries and other genres."""
    return lift.tag_association_rules(identified_movies(spark, data_dir))


TAG_ASSOCIATION_RULES_SQL = f"""
WITH RECURSIVE {CATALOG_CTES},
tagged AS (
    SELECT movie_id,
           unnest(list_distinct(['country:' || c FOR c IN {COUNTRIES_SQL}]
                                || ['genre:' || g FOR g IN {GENRES_SQL}])) AS tag
    FROM identified
),
subsets AS (
    SELECT movie_id, [tag] AS tags FROM tagged
    UNION ALL
    SELECT movie_id, list_append(tags, tag) FROM subsets JOIN tagged USING (movie_id) WHERE tag > tags[-1]
),
frequent AS (
    SELECT tags, count(*) AS n FROM subsets GROUP BY tags
    HAVING n >= 5 AND n * 1000 >= (SELECT count(*) FROM identified)
),
rules AS (
    SELECT list_filter(tags, lambda t: t <> consequent) AS rest, consequent, n
    FROM (SELECT *, unnest(tags) AS consequent FROM frequent) WHERE consequent LIKE 'genre:%'
)
SELECT array_to_string(rest, '/') AS antecedent, consequent, r.n AS movie_count, r.n / a.n AS confidence,
       confidence / (c.n / (SELECT count(*) FROM identified)) AS lift
FROM rules r JOIN frequent a ON a.tags = rest JOIN frequent c ON c.tags = [consequent]
WHERE r.n * 4 >= a.n"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar movies for each movie, based on genres, countries and directors."""
    return lift.similar_movies(identified_movies(spark, data_dir))
