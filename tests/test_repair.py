"""Test repair of split CSV records against a character-by-character reference parser. Malformed lines are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from reelscope.jobs.repair import repair_records
from reelscope.queries.crawls import repair_torn_records
from reelscope.sources.tables import MOVIE_SCHEMA, MOVIE_LINE_SCHEMA
from reelscope.storage.frames import create_local_df
from tests.helpers import collect_tuples

HEADER = ",".join(MOVIE_SCHEMA.names)


def reassemble_sequentially(lines):
    records, start_line_no, in_quotes = [], None, False

    def emit_record(outcome):
        values = (
            [field or None for field in fields]
            if outcome in ("intact", "repaired")
            else [None] * 10
        )
        records.append((start_line_no, line_count, outcome, *values))

    for line_no, line in [*sorted(lines), (None, HEADER)]:
        if line == HEADER and in_quotes:
            emit_record("unclosed")
            in_quotes = False
        if line == HEADER or not (in_quotes or line.strip(" ")):
            continue
        if in_quotes:
            line_count, fields[-1] = line_count + 1, fields[-1] + "\n"
        else:
            start_line_no, line_count, fields, at_field_start = line_no, 1, [""], True
        remaining = list(line)[::-1]
        while remaining:
            char = remaining.pop()
            if char == '"' and (in_quotes or at_field_start):
                in_quotes = not in_quotes
            elif char == "," and not in_quotes:
                fields.append("")
            else:
                fields[-1] += (
                    remaining.pop()
                    if in_quotes and char == "\\" and remaining[-1:] in (['"'], ["\\"])
                    else char
                )
            at_field_start = char == "," and not in_quotes
        if not in_quotes:
            emit_record(
                "field_count"
                if len(fields) != 10
                else "repaired" if line_count > 1 else "intact"
            )
    return records


@pytest.mark.parametrize("partitions", ["1", "150"])
def test_repair_matches_sequential_parser_regardless_of_partitioning(
    spark, configure, tmp_path, capsys, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    rng = random.Random(3)
    tokens = ["a", " ", ",", ",,,,", ",,,,,,,,,", '"', ',"', '",', "\\"]
    texts = [
        (
            HEADER
            if rng.random() < 0.03
            else "".join(rng.choices(tokens, k=rng.randint(0, 5)))
        )
        for _ in range(2500)
    ]
    lines = [
        (3 * i - 50, text)
        for i, text in enumerate(
            [*texts, HEADER, '1,"never closed', *["swallowed"] * 100]
        )
    ]

    result = repair_records(
        create_local_df(spark, rng.sample(lines, len(lines)), MOVIE_LINE_SCHEMA),
        tmp_path,
    )
    expected = reassemble_sequentially(lines)
    assert sorted(collect_tuples(result.outcomes())) == expected
    assert "unclosed" in capsys.readouterr().out
    assert {record[2] for record in expected} == {
        "intact",
        "repaired",
        "field_count",
        "unclosed",
    }
    quarantined = collect_tuples(result.quarantine.select("line_no", "line"))
    assert set(lines[-101:]) <= set(quarantined) <= set(lines) and len(
        quarantined
    ) == len(set(quarantined))


def test_repair_of_archived_lines_matches_sequential_parser(spark, catalog):
    archived_rows = pq.read_table(f"{catalog.folder}/movie_lines.parquet").to_pylist()
    lines = [(row["line_no"], row["line"]) for row in archived_rows]
    assert sorted(
        collect_tuples(repair_torn_records(spark, catalog.folder))
    ) == reassemble_sequentially(lines)
