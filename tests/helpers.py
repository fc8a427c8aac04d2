"""Test table builders, result assertions and pure-Python reference implementations of the cleaning rules."""

import math
import sys
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from reelscope.queries import all_queries
from reelscope.sources.tables import RAW_MOVIE_SCHEMA, TABLE_SCHEMAS
from reelscope.storage.frames import create_local_df

NAN = float("nan")
EXCLUDED_GENRES = ("????", "未知类型")
EXCLUDED_DIRECTORS = ("未知导演",)


class Catalog(NamedTuple):
    folder: str
    raw: list[dict]
    visits: list[dict]

    @classmethod
    def read(cls, folder):
        return cls(
            folder,
            *(
                pq.read_table(f"{folder}/{t}.parquet").to_pylist()
                for t in ("raw_movies", "visits")
            ),
        )


def write_parquet(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name])),
        path,
    )


def write_tables(folder, **tables):
    for name, rows in tables.items():
        write_parquet(Path(folder) / f"{name}.parquet", name, rows)
    return str(folder)


def raw_movies(spark, *movies):
    """Build a raw export from dicts, defaulting to sequential ids and a fixed year and score."""
    rows = [
        {"row_no": i, "movie_id": i, "year": 2000.0, "rating_score": 7.0, **movie}
        for i, movie in enumerate(movies, 1)
    ]
    return create_local_df(
        spark,
        [[row.get(name) for name in RAW_MOVIE_SCHEMA.names] for row in rows],
        RAW_MOVIE_SCHEMA,
    )


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def get_reference_sql(query_name):
    return getattr(
        sys.modules[all_queries()[query_name].__module__],
        f"{query_name.upper()}_SQL",
        None,
    )


def run_duckdb(sql, data_dir):
    """Run `sql` in DuckDB against the tables in `data_dir`, and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLE_SCHEMAS:
                source = path / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE TABLE {path.stem} AS SELECT * FROM read_parquet('{source}')"
                )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, query_name, data_dir):
    columns, expected = run_duckdb(get_reference_sql(query_name), data_dir)
    assert df.columns == columns
    assert_same_rows(collect_tuples(df), expected)


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""

    def sort_key(row):
        return [
            f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
            if isinstance(value, float)
            else value
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert actual_row == expected_row or actual_row == tuple(
            map(approx_if_float, expected_row)
        )


def plan_nodes(df):
    """Run a query and return the operators in its final adaptive plan, including subqueries."""

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return walk(node.plan())
        children = [
            nodes.apply(i)
            for nodes in (node.children(), node.subqueries())
            for i in range(nodes.size())
        ]
        return [node, *(descendant for child in children for descendant in walk(child))]

    df.collect()
    return walk(df._jdf.queryExecution().executedPlan())


def final_plan(df):
    return "\n".join(node.simpleString(100) for node in plan_nodes(df))


def plan_metric(df, operator, metric):
    """Return the value of `metric` for each plan node named `operator`."""
    return [
        node.metrics().apply(metric).value()
        for node in plan_nodes(df)
        if node.nodeName().strip() == operator
    ]


def measure_shuffle_rows(spark, build_query, monkeypatch):
    """Return the row count written by each shuffle in a query, including shuffles upstream of its checkpoints."""
    df_class, row_counts = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_with_metrics(df):
        row_counts.extend(
            plan_metric(df.select("*"), "Exchange", "shuffleRecordsWritten")
        )
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_with_metrics)
    row_counts.extend(plan_metric(build_query(), "Exchange", "shuffleRecordsWritten"))
    return row_counts


def is_present(number):
    return number is not None and not math.isnan(number)


def truncate_year(year):
    return int(year) if is_present(year) and -(2**31) - 1 < year < 2**31 else None


def deduplicate_rows(rows):
    first_row_by_id = {}
    for row in sorted(rows, key=lambda row: row["row_no"]):
        first_row_by_id.setdefault(row["movie_id"], row)
    return list(first_row_by_id.values())


def clean_rows(rows, keep_null_id=False):
    return [
        {**row, "year": truncate_year(row["year"])}
        for row in deduplicate_rows(rows)
        if is_present(row["year"])
        and is_present(row["rating_score"])
        and (keep_null_id or row["movie_id"] is not None)
    ]


def parse_tags(text, excluded=()):
    tokens = (token.strip(" ") for token in (text or "").split("/"))
    return [token for token in dict.fromkeys(tokens) if token and token not in excluded]
