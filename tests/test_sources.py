"""Test readers and writers. The random and malformed CSV data in this module is synthetic."""

import json
import random
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reelscope.sources.csv_files import (
    MALFORMED_COLUMN,
    parse_csv_texts,
    read_csv_multiline,
    read_csv_records,
    stream_csv,
    text_schema,
)
from reelscope.sources.csv_lines import parse_csv_lines, read_csv_lines
from reelscope.sources.json_records import export_json_records, read_json_records
from reelscope.storage import files, scratch
from reelscope.storage.frames import create_local_df
from reelscope.storage.versions import VersionedFolder, VersionedTable
from tests.helpers import NAN, assert_same_rows, collect_tuples

COLUMNS = ["id", "a", "b"]


def generate_random_csv(seed, records=400):
    """Return random CSV text and the field values of each record in it."""
    rng = random.Random(seed)
    tokens = ["x", "é", "界", " ", ",", '"', "\\", "\n", "\r\n", "\r", "#", "\t"]
    text, rows = ",".join(COLUMNS), []
    for i in range(records):
        fields = [
            "".join(rng.choices(tokens, k=rng.randint(0, 4)))
            for _ in range(rng.choice([0, 1, 2, 2, 2, 3]))
        ]
        serialized_fields = [
            (
                '"' + field.replace('"', '""') + '"'
                if re.search('[,"\r\n]', field) or rng.random() < 0.2
                else field
            )
            for field in fields
        ]
        text += rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"]) + ",".join(
            [f"{seed}.{i}", *serialized_fields]
        )
        rows.append([f"{seed}.{i}", *fields])
    return text, rows


def pad_fields(fields):
    return tuple(
        ([field or None for field in fields] + [None] * len(COLUMNS))[: len(COLUMNS)]
    )


def split_line(line):
    """Reference parser: split a line into fields character by character. Return None if text follows a closing quote."""
    fields, remaining = [], list(line)
    while True:
        field = ""
        if remaining[:1] == ['"']:
            remaining.pop(0)
            while remaining and (char := remaining.pop(0)) != '"':
                field += (
                    remaining.pop(0)
                    if char == "\\" and remaining[:1] in (['"'], ["\\"])
                    else char
                )
            if remaining and remaining[0] != ",":
                return None
        while remaining and remaining[0] != ",":
            field += remaining.pop(0)
        fields.append(field)
        if not remaining:
            return fields
        remaining.pop(0)


def test_preserves_quoted_text_with_mixed_line_endings(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    expected = []
    for seed in range(3):
        text, rows = generate_random_csv(seed)
        (tmp_path / f"{seed}.csv").write_bytes(text.encode())
        expected += [(*pad_fields(row), len(row) != len(COLUMNS)) for row in rows]
    df = read_csv_records(spark, tmp_path, COLUMNS, provenance=True)
    assert_same_rows(
        collect_tuples(df.select(*COLUMNS, df[MALFORMED_COLUMN].isNotNull())), expected
    )


def test_parses_csv_text_from_column(spark):
    text, rows = generate_random_csv(seed=9)
    df = parse_csv_texts(
        create_local_df(spark, [(text,), ("id,a,b",)], "content string"),
        "content",
        COLUMNS,
    )
    assert collect_tuples(df.select(COLUMNS)) == [pad_fields(row) for row in rows]
    assert [row[MALFORMED_COLUMN] is None for row in df.collect()] == [
        len(row) == len(COLUMNS) for row in rows
    ]


def test_file_larger_than_partition_is_not_split_mid_record(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    multiline_field = "9,looks like,a record\n\n" * 100
    (tmp_path / "large.csv").write_text(
        f'id,a,b\n1,"{multiline_field}","{multiline_field}"\n2,x,y\n'
    )
    (tmp_path / "small.csv").write_text("id,a,b\n3,x,y\n")
    df = read_csv_records(spark, tmp_path, COLUMNS)
    assert sorted(collect_tuples(df)) == [
        ("1", multiline_field, multiline_field),
        ("2", "x", "y"),
        ("3", "x", "y"),
    ]


def test_quote_in_unquoted_field_is_literal(spark, tmp_path):
    (tmp_path / "inches.csv").write_bytes(b'id,a,b\n1,7" single,x\n2,12" single,y\r\n')
    df = read_csv_records(spark, tmp_path, COLUMNS, provenance=True).select(
        *COLUMNS, MALFORMED_COLUMN
    )
    assert collect_tuples(df) == [
        ("1", '7" single', "x", None),
        ("2", '12" single', "y", None),
    ]


def test_preserves_records_across_parser_buffer_boundaries(spark, tmp_path):
    text, rows = generate_random_csv(seed=4, records=130_000)
    (tmp_path / "large.csv").write_bytes(text.encode())
    df = read_csv_records(spark, tmp_path, COLUMNS, provenance=True)
    actual = df.select(*COLUMNS, df[MALFORMED_COLUMN].isNotNull()).toArrow().to_pydict()
    assert list(zip(*actual.values())) == [
        (*pad_fields(row), len(row) != len(COLUMNS)) for row in rows
    ]


def test_handles_extra_fields_and_quoted_carriage_returns_in_files_streams_and_columns(
    spark, tmp_path
):
    wide_line = "1,x,y" + "," * 21_000
    text = f'id,a,b\r\n{wide_line}\r\n2,x,"abc\r"\n3,x,"\r"\r\n4,"T\r",\n5,x,abc\r\n6,x,"y\r",z\r\n'
    expected = [
        ("1", "x", "y"),
        ("2", "x", "abc\r"),
        ("3", "x", "\r"),
        ("4", "T\r", None),
        ("5", "x", "abc"),
    ]
    expected.append(("6", "x", "y\r"))
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "odd.csv").write_bytes(text.encode())

    parsed_df = parse_csv_texts(
        create_local_df(spark, [(text,)], "content string"), "content", COLUMNS
    )
    for df in (
        read_csv_records(spark, tmp_path / "in", COLUMNS, provenance=True),
        parsed_df,
    ):
        assert collect_tuples(df.select(COLUMNS)) == expected
        assert collect_tuples(df.select(MALFORMED_COLUMN).dropna()) == [
            (wide_line,),
            ('6,x,"y\r",z',),
        ]

    streamed_rows = []
    writer = (
        stream_csv(spark, tmp_path / "in", text_schema(COLUMNS))
        .select(COLUMNS)
        .writeStream
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(collect_tuples(batch_df))
    ).trigger(availableNow=True)
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert streamed_rows == expected


def test_drops_only_blank_lines_and_exact_header_matches(spark, tmp_path):
    lines = ["id,a,b", '"id","a","b"', "  ", "1,x,y" + "," * 21_000, "id,a,b"]
    (tmp_path / "lines.csv").write_text("\n".join(lines))
    parsed_df = parse_csv_lines(
        create_local_df(spark, zip(lines), "line string"), "line", COLUMNS
    )
    assert (
        collect_tuples(parsed_df)
        == collect_tuples(read_csv_lines(spark, tmp_path))
        == [("id", "a", "b"), ("1", "x", "y")]
    )


@pytest.mark.parametrize("read", [read_csv_multiline, read_csv_lines])
def test_rejects_files_with_mismatched_column_order(spark, tmp_path, read):
    (tmp_path / "day1.csv").write_text("id,a,b\n1,x,y\n")
    (tmp_path / "day2.csv").write_text("id,b,a\n2,y,x\n")
    with pytest.raises(
        ValueError, match="Headers differ: .*day2.csv has 'id,b,a' instead of 'id,a,b'"
    ):
        read(spark, tmp_path, text_schema(COLUMNS))


def test_long_field_is_not_truncated(spark, tmp_path):
    long_field = 'a "b",\n' * 30_000
    text = 'id,a,b\n1,"' + long_field.replace('"', '""') + '",end'
    (tmp_path / "long.csv").write_text(text)
    text_df = create_local_df(spark, [(text,)], "content string")
    assert collect_tuples(read_csv_records(spark, tmp_path, COLUMNS)) == [
        ("1", long_field, "end")
    ]
    assert collect_tuples(parse_csv_texts(text_df, "content", COLUMNS)) == [
        ("1", long_field, "end", None)
    ]


def test_malformed_line_parsing_matches_reference_parser(spark):
    rng = random.Random(5)
    lines = {
        "".join(rng.choices('aa ,,""\\#\t', k=rng.randint(1, 9))) for _ in range(6000)
    }
    lines = [line for line in lines if line.strip(" ") and split_line(line)] + [
        '1,"' + 'a\\"' * 30_000
    ]
    df = parse_csv_lines(
        create_local_df(spark, [(line,) for line in lines], "line string"),
        "line",
        COLUMNS,
    )
    assert collect_tuples(df) == [pad_fields(split_line(line)) for line in lines]


@pytest.mark.parametrize("read", [read_csv_multiline, read_csv_lines])
def test_infers_schema_when_not_provided(spark, tmp_path, read):
    (tmp_path / "a.csv").write_bytes(
        '\N{BYTE ORDER MARK}"the id",score,note\r\n1,7,NA\r\n'.encode()
    )
    (tmp_path / "b.csv").write_text('"the id",score,note\n2,8.5,\n')
    df = read(spark, tmp_path)
    assert df.dtypes == [("the id", "int"), ("score", "double"), ("note", "string")]
    assert sorted(collect_tuples(df)) == [(1, 7.0, "NA"), (2, 8.5, None)]


def test_json_export_writes_strict_json_and_replaces_previous_export(spark, tmp_path):
    schema = "id bigint, score double, note string"
    export_json_records(create_local_df(spark, [(0, 0.0, "old")], schema), tmp_path)
    df = create_local_df(
        spark, [(2**63 - 1, NAN, ""), (None, float("-inf"), '界\n"\\')], schema
    )
    path = export_json_records(df, tmp_path)

    lines = [
        line
        for part in sorted(Path(path).glob("*.json"))
        for line in part.read_bytes().splitlines()
    ]
    assert list(map(json.loads, lines)) == [
        {"id": 2**63 - 1, "score": None, "note": ""},
        {"id": None, "score": None, "note": '界\n"\\'},
    ]
    assert read_json_records(spark, tmp_path, df.schema).count() == 2


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, spark.range(0).schema)
    table.replace(spark.range(2))
    with pytest.raises(OSError), table.new_version() as path:
        spark.range(9).write.mode("append").parquet(path)
        raise OSError("simulated crash")
    assert table.read().count() == 2
    table.replace(spark.range(3))
    assert (table.read().count(), table.read(as_of=1).count()) == (3, 2)


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, spark.range(0).schema)
    for version_number in (0, 1, 1):
        table.append(spark.range(5), version_number)
    assert table.read().count() == 10


def test_prune_removes_only_versions_created_by_same_writer(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    with VersionedFolder(spark, tmp_path).new_version():
        pass
    folder = VersionedFolder(spark, tmp_path)
    for _ in range(4):
        with folder.new_version():
            pass
    folder.prune(keep=2)
    assert [version.number for version in folder.versions()] == [1, 4, 5]
    assert (tmp_path / "notes.txt").exists()


def test_current_version_lookup_does_not_list_full_history(
    spark, tmp_path, monkeypatch
):
    folder = VersionedFolder(spark, tmp_path)
    for version_number, first_version in [
        (1, 0),
        (150, 0),
        (250, 0),
        (399, 0),
        (400, 400),
    ]:
        with folder.new_version(version_number, first_version):
            pass
    with pytest.raises(OSError), folder.new_version(500):
        raise OSError("simulated crash")
    assert [version.number for version in folder.obsolete()] == [1, 150, 250]

    listed_folders = []
    original = files.folders_holding
    monkeypatch.setattr(
        files,
        "folders_holding",
        lambda *args: listed_folders.append(Path(args[1]).name) or original(*args),
    )
    assert [version.number for version in VersionedFolder(spark, tmp_path).live()] == [
        399,
        400,
    ]
    assert listed_folders == ["since000500", "since000400", "since000300"]


def test_current_path_raises_when_no_version_is_published(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        VersionedFolder(spark, tmp_path / "absent").current_path()


def test_scratch_data_uses_shared_folder_and_is_deleted_on_scope_exit(spark):
    unscoped_dir = Path(urlparse(scratch.create_scratch_folder(spark, "kept")).path)
    with scratch.scratch_scope(spark):
        scoped_dir = Path(
            urlparse(scratch.create_scratch_folder(spark, "temporary")).path
        )
        assert scoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
        scratch.checkpoint(spark.range(3))
        checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
        assert checkpoint_dir.is_relative_to(scoped_dir.parent) and any(
            checkpoint_dir.iterdir()
        )
    assert (
        unscoped_dir.exists()
        and not scoped_dir.exists()
        and not checkpoint_dir.exists()
    )
    assert scratch.checkpoint(spark.range(3)).count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_raises(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
