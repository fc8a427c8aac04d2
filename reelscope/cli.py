"""Profile, clean, rank and keep current a crawled movie catalog.

DATA_DIR is a folder of Parquet tables: raw_movies, movie_updates, visits, movie_files and movie_lines.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from reelscope.jobs import (
    catalog_report,
    csv_sql,
    imputed_report,
    ingest,
    publish,
    repair,
    sql,
)
from reelscope.models import imputation
from reelscope.plans.recipes import filter_valid_years
from reelscope.plans.traffic import data_request_points
from reelscope.queries import all_queries
from reelscope.queries.inputs import cleaned_movies, identified_movies, raw_movies
from reelscope.session import build_session
from reelscope.sources.json_records import export_json_records
from reelscope.sources.reports import Report, publish_reports, show_report
from reelscope.sources.tables import read_table, stream_table
from reelscope.storage import files
from reelscope.storage.scratch import scratch_scope
from reelscope.streaming import aggregates, catalog, fetches, traffic

# Each streaming job, and the table that it follows.
STREAMS = {
    "upsert": (catalog.UpsertedCatalog, "movie_updates"),
    "clean-catalog": (catalog.CleanCatalog, "movie_updates"),
    "year-totals": (aggregates.YearTotals, "movie_updates"),
    "genre-leaderboard": (aggregates.GenreLeaderboard, "movie_updates"),
    "country-genre-lift": (aggregates.CountryGenreLift, "movie_updates"),
    "weighted-scores": (fetches.WeightedScores, "movie_updates"),
    "missing-profile": (fetches.DailyMissingProfile, "movie_updates"),
    "visit-counter": (traffic.VisitCounter, "visits"),
    "request-counts": (traffic.RequestCounts, "visits"),
    "hourly-visits": (traffic.HourlyVisits, "visits"),
}
PREDICTORS = {
    "scores": imputation.predict_missing_scores,
    "years": imputation.predict_missing_years,
    "genres": imputation.predict_missing_genres,
}


def report(spark: SparkSession, csv_folder: str, output: str) -> None:
    """Profile and clean movie CSV files, then print and store six analyses."""
    catalog_report.run_catalog_report(spark, csv_folder, output)


def report_imputed(spark: SparkSession, csv_folder: str, output: str) -> None:
    """Read CSV line by line, impute missing years, then print and store four analyses."""
    imputed_report.run_imputed_report(spark, csv_folder, output)


def report_lift(spark: SparkSession, csv_folder: str) -> None:
    """Print the genres that are most over-represented in a country."""
    catalog_report.run_lift_report(spark, csv_folder)


def ingest_csv(spark: SparkSession, csv_folder: str, output: str) -> None:
    """Load movie CSV files into a typed table and a quarantine."""
    quarantine = ingest.ingest_csv(spark, csv_folder, output).quarantine
    show_report(
        "Quarantined records", quarantine.groupBy("reason").count().orderBy("reason")
    )


def publish_catalog(spark: SparkSession, data_dir: str, output: str) -> None:
    """Store the cleaned movies and their bridge tables by decade."""
    inventory = publish.summarize_partitions(
        publish.publish_catalog(cleaned_movies(spark, data_dir), output)
    )
    show_report("Published rows", inventory.orderBy("table_name", "decade"), 60)


def export_ranking(spark: SparkSession, data_dir: str, output: str) -> None:
    """Store all cleaned movies from best to worst."""
    ranking = publish.export_ranking(
        filter_valid_years(identified_movies(spark, data_dir)), output
    )
    show_report("Best movies", ranking.orderBy("position"))


def export_json(spark: SparkSession, data_dir: str, output: str) -> None:
    """Export the raw movies as JSON Lines."""
    print(export_json_records(raw_movies(spark, data_dir), output))


def export_points(spark: SparkSession, data_dir: str, output: str, seed: int) -> None:
    """Export five random points for each data request as JSON Lines."""
    print(
        export_json_records(
            data_request_points(read_table(spark, data_dir, "visits"), seed=seed),
            output,
        )
    )


def run_sql(spark: SparkSession, data_dir: str, statement: str, title: str) -> None:
    """Query the views movies, movie_genres and movie_directors."""
    sql.run_sql(cleaned_movies(spark, data_dir), statement, title)


def query_csv(
    spark: SparkSession, csv_folder: str, output: str, statement: str, title: str
) -> None:
    """Load movie CSV files and query the same views. OUTPUT then serves other commands as DATA_DIR."""
    csv_sql.run_csv_sql(spark, csv_folder, output, statement, title)


def repair_lines(spark: SparkSession, data_dir: str, output: str) -> None:
    """Put torn CSV lines back together into a table of records and a quarantine."""
    repair.repair_records(read_table(spark, data_dir, "movie_lines"), output)


def predict(spark: SparkSession, target: str, data_dir: str, output: str) -> None:
    """Train and store a model for a column with gaps, and store its prediction for every movie."""
    predictions = PREDICTORS[target](
        raw_movies(spark, data_dir), files.join(output, "model")
    )
    publish_reports(
        [Report(target, f"Predicted {target}", predictions)],
        files.join(output, "predictions"),
    )


def stream(
    spark: SparkSession, job: str, data_dir: str, output: str, every: str | None
) -> None:
    """Bring a streaming job's tables up to date, resuming where it stopped."""
    job_class, table = STREAMS[job]
    streaming_job = job_class(spark, output)
    if streaming_job.needs_export():
        streaming_job.load_export(raw_movies(spark, data_dir))
    show_report(job, streaming_job.run(stream_table(spark, data_dir, table), every))


def stream_csv(
    spark: SparkSession, csv_folder: str, output: str, every: str | None
) -> None:
    """Take newly landed CSV files into a table with one record for each movie."""
    job = catalog.CsvIngest(spark, output)
    show_report("Movies", job.run(job.watch(csv_folder), every).drop("summary"))


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None, rows: int
) -> None:
    """Run one of the ready-made queries; `list` names them."""
    result = all_queries()[name](spark, data_dir)
    if output:
        publish_reports([Report(name, name, result, rows)], output)
    else:
        show_report(name, result, rows)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelscope", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    choices = {"job": STREAMS, "target": PREDICTORS, "name": all_queries()}

    def add(command: Callable, *positionals: str) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(
                positional, metavar=positional.upper(), choices=choices.get(positional)
            )
        return subparser

    for command in (report, report_imputed, ingest_csv):
        add(command, "csv_folder", "output")
    add(report_lift, "csv_folder")
    for command in (publish_catalog, export_ranking, export_json, repair_lines):
        add(command, "data_dir", "output")
    add(export_points, "data_dir", "output").add_argument("--seed", type=int, default=0)
    add(run_sql, "data_dir", "statement").add_argument("--title", default="Result")
    add(query_csv, "csv_folder", "output", "statement").add_argument(
        "--title", default="Result"
    )
    add(predict, "target", "data_dir", "output")
    for subparser in (
        add(stream, "job", "data_dir", "output"),
        add(stream_csv, "csv_folder", "output"),
    ):
        subparser.add_argument(
            "--every", help="keep running, with a batch this often, such as '1 minute'"
        )
    subparser = add(query, "name", "data_dir")
    subparser.add_argument("--output", help="store the whole result in this folder")
    subparser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    commands.add_parser("list", help="Describe the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    if command is None:
        for name, function in all_queries().items():
            print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")
        return
    spark = build_session(f"reelscope {command.__name__}")
    with scratch_scope(spark):
        command(spark, **arguments)
