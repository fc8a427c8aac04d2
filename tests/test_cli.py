import pytest

from reelscope.cli import main
from reelscope.queries import all_queries
from reelscope.sources.archive import restore_text
from reelscope.sources.tables import read_table

COMMANDS = {
    "report {csv} {out}": "Best movies by weighted score",
    "report-imputed {csv} {out}": "Three best movies of each genre",
    "report-lift {csv}": "Borea, Republic of",
    "ingest-csv {csv} {out}": "bad_number",
    "stream-csv {csv} {out}": "movie_id",
    "publish-catalog {data} {out}": "movie_directors",
    "export-ranking {data} {out}": "position",
    "export-json {data} {out}": "v000001-from0",
    "export-points {data} {out} --seed 3": "v000001-from0",
    "run-sql {data} TABLE`movies` --title Everything": "== Everything ==",
    "query-csv {csv} {out} TABLE`movie_genres` --title Mentions": "== Mentions ==",
    "repair-lines {data} {out}": "intact",
    "predict years {data} {out}": "predicted_year",
    "stream year-totals {data} {out}": "old_count",
    "query tag_leaderboard {data} --rows 3": "only showing top 3 rows",
    "query year_trend {data} --output {out}": "avg_rating",
}


@pytest.fixture(scope="module")
def csv_folder(spark, odd_dir, tmp_path_factory):
    landing_dir = str(tmp_path_factory.mktemp("cli") / "csv")
    return restore_text(
        read_table(spark, odd_dir, "movie_files"), "content", landing_dir
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_command_runs_and_prints_its_result(
    odd_dir, csv_folder, tmp_path, capsys, command
):
    main(
        [
            arg.format(data=odd_dir, csv=csv_folder, out=tmp_path)
            for arg in command.split()
        ]
    )
    assert COMMANDS[command] in capsys.readouterr().out


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
