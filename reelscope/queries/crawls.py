"""Queries that run the CSV readers and CSV-based jobs on the archived crawl tables `movie_files` and `movie_lines`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelscope.jobs.catalog_report import run_catalog_report, run_lift_report
from reelscope.jobs.csv_sql import run_csv_sql
from reelscope.jobs.imputed_report import run_imputed_report
from reelscope.jobs.ingest import ingest_file_table
from reelscope.jobs.repair import repair_records
from reelscope.operators.column_types import apply_schema, infer_column_types
from reelscope.plans.vocabulary import NUMERIC_COLUMNS
from reelscope.queries.associations import ROUNDED_TOP_CELLS_SQL, cooccurrence_ctes
from reelscope.queries.inputs import DIRECTORS_SQL, GENRES_SQL, union_sql
from reelscope.sources import archive, csv_files, csv_lines
from reelscope.sources.csv_headers import parse_header
from reelscope.sources.tables import MOVIE_SCHEMA, RAW_MOVIE_SCHEMA, read_table
from reelscope.storage.files import join
from reelscope.storage.scratch import create_scratch_folder
from reelscope.streaming.catalog import CsvIngest

_NUMBER = r"' *[+-]?[0-9]+(\.[0-9]+)? *'"
_READ_AS = {
    "string": "{c}",
    "double": f"if(regexp_full_match({{c}}, {_NUMBER}), TRY_CAST(trim({{c}}) AS DOUBLE), NULL)",
    "bigint": f"if(regexp_full_match({{c}}, {_NUMBER}), TRY_CAST(split_part(trim({{c}}), '.', 1) AS BIGINT), NULL)",
}


def _named_fields_sql(schema: StructType) -> str:
    return ", ".join(
        f"nullif(fields[{i}], '') AS {name}" for i, name in enumerate(schema.names, 1)
    )


def _typed_fields_sql(schema: StructType) -> str:
    return ", ".join(
        f"{_READ_AS[f.dataType.simpleString()].format(c=f.name)} AS {f.name}"
        for f in schema
    )


_FILE_CTES = rf"""
texts AS (
    SELECT file_id, unnest(found) AS record, generate_subscripts(found, 1) AS place
    FROM (SELECT file_id, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+')[2:] AS found FROM movie_files)
),
split AS (
    SELECT file_id, place, [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                            FOR f IN regexp_extract_all(',' || record, ',((?:"[^"]*")+|[^,]*)', 1)] AS fields
    FROM texts
),
records AS (SELECT file_id, place, len(fields) AS field_count, {_named_fields_sql(RAW_MOVIE_SCHEMA)} FROM split),
typed AS (
    SELECT {_typed_fields_sql(RAW_MOVIE_SCHEMA)}, records.year IS NOT NULL AND records.rating_score IS NOT NULL AS complete
    FROM records
),
first_rows AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY row_no) = 1),
cleaned AS (
    SELECT * REPLACE (TRY_CAST(trunc(year) AS INTEGER) AS year, coalesce(genres, '未知类型') AS genres,
                      coalesce(countries, '未知国家') AS countries)
    FROM first_rows WHERE complete
)"""

_LINE_CTES = rf"""
split AS (
    SELECT line_no,
           [if(f LIKE '"%', regexp_replace(regexp_extract(f, '^"((?:[^"\\]|\\.?)*)', 1), '\\(["\\])', '\1', 'g'), f)
            FOR f IN regexp_extract_all(',' || line, ',((?:"(?:[^"\\]|\\.?)*)?[^,]*)', 1)] AS fields
    FROM movie_lines WHERE trim(line, ' ') <> '' AND line <> '{",".join(MOVIE_SCHEMA.names)}'
),
typed AS (SELECT line_no, {_typed_fields_sql(MOVIE_SCHEMA)} FROM (SELECT line_no, {_named_fields_sql(MOVIE_SCHEMA)} FROM split))"""


def read_csv_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record in the archived CSV files into a typed row."""
    return csv_files.read_csv_multiline(
        spark, _restore_csv_files(spark, data_dir), RAW_MOVIE_SCHEMA
    )


READ_CSV_MULTILINE_SQL = f"WITH {_FILE_CTES} SELECT * EXCLUDE (complete) FROM typed"


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived CSV line into a typed row, including fragments of multiline records."""
    lines = read_table(spark, data_dir, "movie_lines")
    return apply_schema(
        csv_lines.parse_csv_lines(lines, "line", MOVIE_SCHEMA.names), MOVIE_SCHEMA
    )


READ_CSV_LINES_SQL = f"WITH {_LINE_CTES} SELECT * FROM typed"


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type from the CSV files and count its non-numeric values."""
    records = csv_files.parse_csv_texts(
        read_table(spark, data_dir, "movie_files"), "content", RAW_MOVIE_SCHEMA.names
    )
    return infer_column_types(records.select(RAW_MOVIE_SCHEMA.names)).drop(
        "numeric_type", "blank_count"
    )


_COLUMN_TYPE = rf"""
SELECT '{{c}}' AS column_name, list_position({RAW_MOVIE_SCHEMA.names}, '{{c}}') AS position,
       count(*) - count({{c}}) AS null_count,
       count(*) FILTER (regexp_full_match({{c}}, ' *[+-]?[0-9]+ *')) AS whole_count,
       count(*) FILTER (regexp_full_match({{c}}, ' *[+-]?[0-9]+\.[0-9]+ *')) AS decimal_count,
       count({{c}}) - whole_count - decimal_count AS text_count,
       CASE WHEN text_count > 0 OR count({{c}}) = 0 THEN 'string'
            WHEN decimal_count > 0 OR count(TRY_CAST({{c}} AS BIGINT)) < whole_count THEN 'double'
            WHEN count(TRY_CAST({{c}} AS INTEGER)) = whole_count THEN 'int'
            ELSE 'bigint' END AS data_type
FROM records"""
INFER_CSV_SCHEMA_SQL = f"""
WITH {_FILE_CTES}
SELECT column_name, position, data_type, null_count, whole_count, decimal_count, text_count
FROM ({union_sql(_COLUMN_TYPE, RAW_MOVIE_SCHEMA.names)})"""


def ingest_csv_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files into a typed table, quarantine invalid records and return each record's outcome."""
    source_files = read_table(spark, data_dir, "movie_files")
    accepted, quarantined = ingest_file_table(
        source_files, create_scratch_folder(spark, "ingest")
    )
    outcomes = accepted.select("file_id", "row_no", F.lit("accepted").alias("outcome"))
    return outcomes.union(quarantined.select("file_id", "row_no", "reason"))


_UNREADABLE = " OR ".join(
    f"NOT regexp_full_match({name}, {_NUMBER})"
    for name in ("movie_id", *NUMERIC_COLUMNS)
)
INGEST_CSV_WITH_QUARANTINE_SQL = f"""
WITH {_FILE_CTES}
SELECT file_id, CAST(row_no AS BIGINT) AS row_no,
       CASE WHEN field_count <> 11 THEN 'field_count'
            WHEN {_UNREADABLE} THEN 'bad_number'
            WHEN movie_id IS NULL THEN 'missing_id'
            WHEN year IS NULL OR rating_score IS NULL THEN 'missing_required'
            ELSE 'accepted' END AS outcome
FROM records"""


def catalog_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog report on the archived CSV files and return its data quality metrics."""
    return run_catalog_report(
        spark,
        _restore_csv_files(spark, data_dir),
        create_scratch_folder(spark, "report"),
    )


_MISSING = "SELECT 'missing', '{c}', count(*) FILTER (coalesce(trim({c}, ' '), '') = '') FROM records"
_STATISTICS = """
SELECT unnest(['mean', 'stddev', 'min', 'max']), '{c}', unnest([avg({c}), stddev({c}), min({c}), max({c})])
FROM cleaned"""
_COMMONEST = "SELECT 'top_{c}', {c}, count(*) FROM cleaned GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 10"
CATALOG_REPORT_JOB_SQL = f"""
WITH {_FILE_CTES}
SELECT 'rows' AS section, unnest(['raw', 'clean', 'removed']) AS item, unnest([raw, clean, raw - clean]) AS value
FROM (SELECT count(*) AS raw, (SELECT count(*) FROM cleaned) AS clean FROM records)
UNION ALL {union_sql(_MISSING, RAW_MOVIE_SCHEMA.names)}
UNION ALL {union_sql(_STATISTICS, NUMERIC_COLUMNS)}
UNION ALL {union_sql(_COMMONEST, ["genres", "countries"])}"""


def country_genre_lift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV files and print the country-genre pairs ranked by lift."""
    return run_lift_report(spark, _restore_csv_files(spark, data_dir))


COUNTRY_GENRE_LIFT_JOB_SQL = f"""
WITH {_FILE_CTES}, {cooccurrence_ctes("cleaned WHERE movie_id IS NOT NULL")} {ROUNDED_TOP_CELLS_SQL}"""


def imputed_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the imputed report on the archived CSV lines and return its data quality metrics."""
    scratch_dir = create_scratch_folder(spark, "imputed-report")
    landing_dir = archive.restore_text(
        read_table(spark, data_dir, "movie_lines"), "line", join(scratch_dir, "landing")
    )
    return run_imputed_report(
        spark, landing_dir, join(scratch_dir, "reports"), columns=MOVIE_SCHEMA.names
    )


_COLUMN_FIGURES = """
SELECT '{c}' AS column_name, (SELECT count(*) FROM typed) AS raw_rows, count(*) AS clean_rows,
       (SELECT count(*) - count({c}) FROM typed) AS missing_count,
       (SELECT TRY_CAST(fill AS INTEGER) FROM median WHERE '{c}' = 'year') AS fill_value,
       avg(x) AS mean, stddev(x) AS stddev, min(x) AS min_value, max(x) AS max_value
FROM (SELECT CASE '{c}' WHEN 'year' THEN year WHEN 'rating_score' THEN rating_score END AS x FROM imputed)"""
IMPUTED_REPORT_JOB_SQL = f"""
WITH {_LINE_CTES},
median AS (SELECT trunc(quantile_disc(year, 0.5)) AS fill FROM typed),
imputed AS (
    SELECT TRY_CAST(trunc(coalesce(year, (SELECT fill FROM median))) AS INTEGER) AS year, rating_score
    FROM typed WHERE genres IS NOT NULL
)
{union_sql(_COLUMN_FIGURES, MOVIE_SCHEMA.names)}"""


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived CSV files from a landing directory into a table deduplicated by movie ID."""
    job = CsvIngest(spark, create_scratch_folder(spark, "csv-ingest"))
    return job.run(job.watch(_restore_csv_files(spark, data_dir)))


STREAM_CSV_INGEST_SQL = f"WITH {_FILE_CTES} SELECT * EXCLUDE (complete) FROM first_rows WHERE movie_id IS NOT NULL"


def csv_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV files and use SQL to count movies, genres, directors and debuts per year."""
    scratch_dir = create_scratch_folder(spark, "csv-sql")
    landing_dir = archive.restore_files(
        read_table(spark, data_dir, "movie_files"), join(scratch_dir, "landing")
    )
    return run_csv_sql(spark, landing_dir, join(scratch_dir, "tables"))


CSV_SQL_JOB_SQL = f"""
WITH {_FILE_CTES},
movies AS (
    SELECT TRY_CAST(trunc({_READ_AS["double"].format(c="year")}) AS INTEGER) AS year, genres, directors
    FROM (FROM records
          QUALIFY row_number() OVER (
              PARTITION BY {_READ_AS["bigint"].format(c="movie_id")} ORDER BY file_id, place) = 1)
    WHERE year IS NOT NULL AND rating_score IS NOT NULL
),
debuts AS (SELECT min(year) AS debut FROM (SELECT year, unnest({DIRECTORS_SQL}) AS name FROM movies) GROUP BY name)
SELECT year, count(*) AS movie_count,
       list_unique(flatten(list(coalesce({GENRES_SQL}, [])))) AS genre_count,
       list_unique(flatten(list(coalesce({DIRECTORS_SQL}, [])))) AS director_count,
       (SELECT count(*) FROM debuts WHERE debut = year) AS debut_count
FROM movies GROUP BY year"""


def infer_line_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type from the CSV lines and report the line of its first non-numeric value."""
    lines = read_table(spark, data_dir, "movie_lines")
    header = csv_lines.find_header(lines, MOVIE_SCHEMA.names)
    types = infer_column_types(
        csv_lines.parse_csv_lines(lines, "line", parse_header(header), [header]),
        "line_no",
    )
    return types.select(
        "column_name", "position", "data_type", "numeric_type", "first_text_line"
    )


_LINE_COLUMN_TYPE = f"""
SELECT '{{c}}' AS column_name, list_position({MOVIE_SCHEMA.names}, '{{c}}') AS position,
       CASE WHEN count(number) = 0 THEN NULL
            WHEN bool_or(number LIKE '%.%') OR count(TRY_CAST(number AS BIGINT)) < count(number) THEN 'double'
            WHEN count(TRY_CAST(number AS INTEGER)) = count(number) THEN 'int'
            ELSE 'bigint' END AS numeric_type,
       min(line_no) FILTER (field <> '' AND number IS NULL) AS first_text_line
FROM (SELECT line_no, fields[list_position({MOVIE_SCHEMA.names}, '{{c}}')] AS field,
             if(regexp_full_match(field, {_NUMBER}), field, NULL) AS number
      FROM split)"""
INFER_LINE_SCHEMA_SQL = f"""
WITH {_LINE_CTES}
SELECT column_name, position, coalesce(if(first_text_line IS NULL, numeric_type, NULL), 'string') AS data_type,
       numeric_type, first_text_line
FROM ({union_sql(_LINE_COLUMN_TYPE, MOVIE_SCHEMA.names)})"""


def repair_torn_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble the archived CSV lines into records and return each record's outcome."""
    return repair_records(
        read_table(spark, data_dir, "movie_lines"),
        create_scratch_folder(spark, "repair"),
    ).outcomes()


def _restore_csv_files(spark: SparkSession, data_dir: str) -> str:
    landing_dir = join(create_scratch_folder(spark, "crawl"), "landing")
    return archive.restore_text(
        read_table(spark, data_dir, "movie_files"), "content", landing_dir
    )
