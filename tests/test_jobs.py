"""End-to-end tests for the batch jobs, using nine synthetic records with hand-computed expected reports."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelscope.jobs.catalog_report import run_catalog_report
from reelscope.jobs.csv_sql import run_csv_sql
from reelscope.jobs.imputed_report import run_imputed_report
from reelscope.jobs.ingest import ingest_csv, run_validation
from reelscope.jobs.publish import export_ranking, publish_catalog
from reelscope.jobs.sql import run_sql
from reelscope.plans import leaderboards, lift
from reelscope.plans.quality import ValidationLimits
from reelscope.plans.recipes import clean_by_dropping
from reelscope.queries.crawls import csv_sql_job, infer_line_schema
from reelscope.queries.defects import validate_catalog
from reelscope.queries.inputs import identified_movies
from reelscope.sources.archive import restore_files
from reelscope.sources.csv_files import read_csv_multiline, read_numbered_records
from reelscope.sources.tables import RAW_MOVIE_SCHEMA, read_table
from reelscope.storage.frames import create_local_df
from reelscope.storage.versions import VersionedFolder
from tests.helpers import raw_movies, collect_tuples, write_tables

MOVIES_CSV = """\
movie_id,title,year,rating_score,rating_count,collect_count,genres,countries,directors,summary
1,Alpha,1994,9.0,1000,2000,Drama/Crime,US,Ann,"One, ""two""
three"
1,Alpha,1994,9.0,1000,2000,Drama/Crime,US,Ann,"One, ""two""
three"
2,Beta,1999,8.0,100,150,Drama/ Comedy/Drama,US / FR,Ann/Bo,
3,Gamma,2001,8.0,10,20,Comedy/,FR,,简介
4,Delta,,7.0,50,60,Drama,US,Bo,x
5,Epsilon,2005,,,5,Crime,JP,Cy,x
6,Zeta,1979,6.0,0,0,,,Cy,x
7,Eta,1980,5.0,,1,????,JP,Cy,x
8,Alpha,2010,7.0,40,80,Crime,,Bo," "
"""


@pytest.fixture
def csv_folder(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "movies.csv").write_text(MOVIES_CSV, encoding="utf-8")
    return tmp_path / "in"


@pytest.fixture
def movies(spark, csv_folder):
    return clean_by_dropping(read_csv_multiline(spark, csv_folder))


def read_published_rows(spark, output_dir, table_name):
    """Read the rows of a published table with PyArrow, in file name order."""
    part_files = sorted(
        Path(VersionedFolder(spark, output_dir).current_path(), table_name).glob(
            "*.parquet"
        )
    )
    return [
        tuple(row.values())
        for path in part_files
        for row in pq.ParquetFile(path).read().to_pylist()
    ]


def test_catalog_report_prints_and_stores_every_report(
    spark, csv_folder, tmp_path, capsys
):
    output_dir = tmp_path / "out"
    metrics = {
        row[:2]: row.value
        for row in run_catalog_report(spark, csv_folder, output_dir).collect()
    }

    assert [metrics["rows", stage] for stage in ("raw", "clean", "removed")] == [
        9,
        6,
        3,
    ]
    assert [
        metrics["missing", column]
        for column in ("title", "year", "countries", "summary")
    ] == [0, 1, 2, 2]
    assert read_published_rows(spark, output_dir, "recent_year_trend") == [
        (2010, 1, 7.0, 40),
        (2001, 1, 8.0, 10),
        (1999, 1, 8.0, 100),
        (1994, 1, 9.0, 1000),
        (1980, 1, 5.0, None),
    ]
    assert read_published_rows(spark, output_dir, "top_tags_per_period") == [
        (2010, "Crime", 1, 7.0, 1),
        (2000, "Comedy", 1, 8.0, 1),
        (1990, "Drama", 3, 8.33, 1),
        (1990, "Comedy", 1, 8.0, 2),
        (1990, "Crime", 1, 9.0, 3),
    ]
    assert read_published_rows(spark, output_dir, "weighted_rating_top") == [
        (1, "Alpha", 1994, 9.0, 1000, 8.909, 8.0, 100),
        (2, "Beta", 1999, 8.0, 100, 8.0, 8.0, 100),
        (3, "Gamma", 2001, 8.0, 10, 8.0, 8.0, 100),
        (8, "Alpha", 2010, 7.0, 40, 7.714, 8.0, 100),
    ]
    assert len(read_published_rows(spark, output_dir, "preview")) == 5
    assert read_published_rows(spark, output_dir, "top_values")[0] == (
        "countries",
        "未知国家",
        2,
    )
    assert capsys.readouterr().out.count("\n== ") == 12
    assert [
        spark.table(view).count()
        for view in ("movies", "movie_genres", "movie_directors")
    ] == [6, 7, 6]


def test_imputed_report_uses_consistent_median(spark, csv_folder, tmp_path, capsys):
    output_dir = tmp_path / "out"
    year_stats = (
        run_imputed_report(spark, csv_folder, output_dir)
        .filter("column_name = 'year'")
        .first()
    )

    # Each of the two multiline summaries produces an extra partial record with no year or genres.
    assert year_stats[1:5] == (11, 8, 3, 1994)
    assert read_published_rows(spark, output_dir, "year_trend")[:2] == [
        (1980, 1, 5.0),
        (1994, 3, 8.33),
    ]
    assert read_published_rows(spark, output_dir, "top_rated")[-3:] == [
        ("Delta", 7.0, 1994),
        ("Eta", 5.0, 1980),
        ("Epsilon", None, 2005),
    ]
    assert read_published_rows(spark, output_dir, "tag_distribution")[:4] == [
        ("Drama", 5, 8.2),
        ("Crime", 4, 8.33),
        ("", 1, 8.0),
        (" Comedy", 1, 8.0),
    ]
    assert read_published_rows(spark, output_dir, "top_items_per_tag")[-3:] == [
        ("Drama", "Alpha", 9.0, 1994, 1),
        ("Drama", "Alpha", 9.0, 1994, 2),
        ("Drama", "Beta", 8.0, 1999, 3),
    ]
    assert read_published_rows(spark, output_dir, "schema")[::2][:2] == [
        ("movie_id", "string", "int", 2),
        ("year", "int", "int", 0),
    ]
    assert "27.27%" in capsys.readouterr().out


def test_dedup_orders_by_path_and_position_not_file_size(spark, tmp_path):
    header = MOVIES_CSV.splitlines()[0]
    (tmp_path / "day1.csv").write_text(f"{header}\n1,First,2000,7\n1,Second,2000,7\n")
    (tmp_path / "day2.csv").write_text(f"{header}\n" + "1,Later,2000,7\n" * 50)
    assert [
        movie.title
        for movie in clean_by_dropping(read_csv_multiline(spark, tmp_path)).collect()
    ] == ["First"]


def test_csv_sql_writes_raw_table_for_downstream_jobs(
    spark, csv_folder, tmp_path, capsys
):
    header = MOVIES_CSV.splitlines()[0]
    output_dir = tmp_path / "out"
    (csv_folder / "earlier.csv").write_text(f"{header}\n8,Theta,soon,7,,,War,,Di\n")
    for _ in range(2):
        yearly_df = run_csv_sql(spark, csv_folder, output_dir)
    assert collect_tuples(yearly_df) == [
        (2001, 1, 1, 0, 0),
        (1999, 1, 2, 2, 1),
        (1994, 1, 2, 1, 1),
        (1980, 1, 0, 1, 0),
        (1979, 1, 0, 1, 1),
        (None, 1, 1, 1, 0),
    ]
    assert "debuts by year" in capsys.readouterr().out
    raw_df = read_table(spark, output_dir, "raw_movies", as_stored=True)
    assert raw_df.schema == RAW_MOVIE_SCHEMA
    assert [row.movie_id for row in sorted(raw_df.collect())] == [
        8,
        1,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
    ]

    (csv_folder / "other.csv").write_text(f"extra,{header}\n")
    with pytest.raises(ValueError, match="Headers differ"):
        run_csv_sql(spark, csv_folder, output_dir)


def read_ordered_records(spark, input_dir):
    return collect_tuples(
        read_numbered_records(spark, str(input_dir), ["id", "note"])
        .orderBy("row_no")
        .drop("row_no")
    )


@pytest.mark.parametrize(
    ("settings", "file_count"), [({}, 1), ({"bytes_per_file": 2000}, 5)]
)
def test_restore_compacts_small_files_and_preserves_order(
    spark, tmp_path, settings, file_count
):
    file_ids = [-(2**63), *range(-150, 150), 2**63 - 1]
    archived_files = [
        (i, f'id,note\n{i},"a\n""b"""\n{i},c')
        for i in sorted(file_ids, key=lambda i: i % 7)
    ]
    restore_files(
        create_local_df(spark, archived_files, "file_id bigint, content string"),
        str(tmp_path / "in"),
        **settings,
    )
    assert len(list(tmp_path.rglob("*.txt"))) == file_count
    assert read_ordered_records(spark, tmp_path / "in") == [
        (str(i), note) for i in file_ids for note in ('a\n"b"', "c")
    ]


def test_compaction_does_not_change_parsing_of_edge_case_files(spark, tmp_path):
    # The malformed CSV content is synthetic.
    bodies = [
        "",
        "\n1,x",
        '\r\n2,"y\r"\r\n',
        '\n3,"open',
        "\n4,z\n",
        '\n5,7" disc\n6,"open',
        '\n7,"a"b',
        '\n8,""',
    ]
    headers = ["id,note", '"id","note"', "\N{BYTE ORDER MARK}id,note", "\nid,note"]
    contents = [
        "",
        *(header + body for header in headers for body in bodies),
        "",
        "id,note\n9,last",
    ]
    (tmp_path / "apart").mkdir()
    for i, content in enumerate(contents):
        (tmp_path / "apart" / f"{i:02}.csv").write_bytes(f"{content}\n".encode())
    restore_files(
        create_local_df(spark, enumerate(contents), "file_id bigint, content string"),
        str(tmp_path / "joined"),
    )
    assert read_ordered_records(spark, tmp_path / "joined") == read_ordered_records(
        spark, tmp_path / "apart"
    )


def test_header_mismatch_in_archived_files_raises(spark, tmp_path):
    contents = [MOVIES_CSV, MOVIES_CSV.replace("title,year", "year,title"), MOVIES_CSV]
    archived_files = [
        {"file_id": i, "file_name": f"{i}.csv", "content": content}
        for i, content in enumerate(contents)
    ]
    with pytest.raises(ValueError, match="Headers differ"):
        csv_sql_job(spark, write_tables(tmp_path, movie_files=archived_files))


def test_line_schema_inference_includes_extra_column(spark, tmp_path):
    lines = [
        "",
        f"minutes,{MOVIES_CSV.splitlines()[0]}",
        "95,1,A,1994",
        "120,3000000000,B,n/a,7.5",
        ",,,x",
    ]
    data_dir = write_tables(
        tmp_path,
        movie_lines=[{"line_no": i, "line": line} for i, line in enumerate(lines)],
    )
    inferred_types = collect_tuples(infer_line_schema(spark, data_dir))
    assert inferred_types[:5] == [
        ("minutes", 1, "int", "int", None),
        ("movie_id", 2, "bigint", "bigint", None),
        ("title", 3, "string", None, 2),
        ("year", 4, "string", "int", 3),
        ("rating_score", 5, "double", "double", None),
    ]


def test_catalog_report_error_lists_missing_columns(spark, tmp_path):
    (tmp_path / "other.csv").write_text("movie_id,title\n1,Alpha\n")
    with pytest.raises(ValueError, match="lacks the column.*year, rating_score"):
        run_catalog_report(spark, tmp_path, tmp_path / "out")


def test_minimum_counts_are_inclusive(movies):
    assert collect_tuples(leaderboards.tag_leaderboard(movies, min_count=3)) == [
        ("Drama", 3, 8.33, 400.0)
    ]
    assert collect_tuples(leaderboards.creator_leaderboard(movies, min_count=2)) == [
        ("Ann", 2, 8.5, 1100),
        ("Bo", 2, 7.5, 140),
        ("Cy", 2, 5.5, 0),
    ]
    assert collect_tuples(leaderboards.creator_leaderboard(movies, min_count=3)) == []


def test_lift_thresholds_do_not_change_the_totals(movies):
    all_pairs = [
        ("未知国家", "Crime", 1, 1.0, 0.25, 4.0),
        ("FR", "Comedy", 2, 0.6667, 0.375, 1.78),
        ("US", "Drama", 2, 0.5, 0.375, 1.33),
        ("US", "Crime", 1, 0.25, 0.25, 1.0),
        ("FR", "Drama", 1, 0.3333, 0.375, 0.89),
        ("US", "Comedy", 1, 0.25, 0.375, 0.67),
    ]
    assert (
        collect_tuples(lift.tag_pair_lift(movies, min_left=1, min_right=1, min_pair=1))
        == all_pairs
    )
    assert (
        collect_tuples(lift.tag_pair_lift(movies, min_left=4, min_right=3, min_pair=1))
        == all_pairs[2::3]
    )
    assert (
        collect_tuples(lift.tag_pair_lift(movies, min_left=1, min_right=1, min_pair=2))
        == all_pairs[1:3]
    )


def test_sql_prints_twenty_untruncated_rows_and_returns_full_result(movies, capsys):
    statement = "SELECT repeat(genre, 9) AS name, explode(sequence(1, 4)) AS n FROM movie_genres ORDER BY name"
    assert run_sql(movies, statement, "Long names").count() == 28
    stdout = capsys.readouterr().out
    assert (
        "== Long names ==" in stdout
        and "Comedy" * 9 in stdout
        and "only showing top 20 rows" in stdout
    )


def test_ingest_quarantines_raw_text_and_is_idempotent(spark, tmp_path):
    # Synthetic records: the first is valid and each of the others has one defect.
    records = [
        "1,7,Fine,1994.0,8,12.0,,,,,",
        "2,,Bad,1994年,8,,,,,,",
        "3,,NoId,1994,8,,,,,,",
        '4,9,,"",8,,,,,,',
        "5,x",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "monday.csv").write_bytes(
        "\r\n".join([",".join(RAW_MOVIE_SCHEMA.names), *records, ""]).encode()
    )
    ingest_csv(spark, tmp_path / "in", tmp_path / "out")
    accepted_df, quarantine_df = ingest_csv(spark, tmp_path / "in", tmp_path / "out")

    assert collect_tuples(accepted_df.select("movie_id", "year", "rating_count")) == [
        (7, 1994.0, 12)
    ]
    assert sorted(
        collect_tuples(
            quarantine_df.select(
                "original.row_no", "reason", "original.year", "malformed_record"
            )
        )
    ) == [
        ("2", "bad_number", "1994年", None),
        ("3", "missing_id", "1994", None),
        ("4", "missing_required", None, None),
        ("5", "field_count", None, "5,x"),
    ]
    assert quarantine_df.first().file_name.endswith("/monday.csv")


def test_republish_replaces_tables_and_partitions_by_decade(spark, movies, tmp_path):
    publish_catalog(movies, tmp_path / "out")
    tables = publish_catalog(movies.filter("movie_id > 1"), tmp_path / "out")
    assert [df.count() for df in tables.values()] == [5, 5, 5]
    assert [
        row[-1]
        for row in read_published_rows(
            spark, tmp_path / "out", "movie_directors/decade=1990"
        )
    ] == ["Ann", "Bo"]


def test_exported_ranking_is_sorted_across_part_files(spark, odd_dir, tmp_path):
    movies_df = identified_movies(spark, odd_dir)
    export_ranking(movies_df.limit(3), tmp_path)
    export_ranking(movies_df, tmp_path)
    assert [row[0] for row in read_published_rows(spark, tmp_path, "ranking")] == list(
        range(1, movies_df.count() + 1)
    )


def test_validation_applies_custom_limits_and_reports_every_rule(spark, capsys):
    raw_df = raw_movies(spark, {"year": 1950.0}, {"year": 1949.0, "rating_count": 0})
    violations_df = run_validation(raw_df, ValidationLimits(min_year=1950))
    assert collect_tuples(violations_df) == [
        (2, "year_invalid", 2),
        (2, "score_without_votes", 2),
    ]
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|year_invalid|1|" in stdout and "|id_missing|0|" in stdout


def test_validation_raises_if_stored_table_lacks_required_column(spark, tmp_path):
    raw_movies(spark, {}).drop("collect_count").write.parquet(
        str(tmp_path / "raw_movies.parquet")
    )
    with pytest.raises(ValueError, match="lacks the column.* collect_count;"):
        validate_catalog(spark, tmp_path)
