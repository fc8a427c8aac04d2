import random
import re
import zlib
from collections import Counter

import duckdb
import pytest

from reelscope.llm import queries
from reelscope.llm.sharding import assign_shards, line_size, write_shards
from reelscope.storage.frames import create_local_df
from tests.helpers import assert_same_rows, final_plan, collect_tuples
from tests.llm.corpus import (
    SCHEMA,
    make_edge_case_rows,
    input_columns_preserved,
    table,
    with_clashing_columns,
)


@pytest.fixture(autouse=True)
def many_ranges(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def reference_shards(rows, n_shards):
    total_size = sum(size for _, size in rows)
    offset = 0
    shard_counts = Counter()
    result = []
    for key, size in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1])
    ):
        shard = min((2 * offset + size) * n_shards // (2 * total_size), n_shards - 1)
        result.append((key, size, shard, shard_counts[shard]))
        offset, shard_counts[shard] = offset + size, shard_counts[shard] + 1
    return result


@pytest.mark.parametrize("n_shards", [1, 16, 5000])
def test_shards_match_sequential_reference_with_hot_key(spark, n_shards):
    rng = random.Random(n_shards)
    rows = (
        [(rng.randint(-500, 500), rng.randint(0, 10**15)) for _ in range(1400)]
        + [(7, 10**14)] * 700
        + [(None, 5)]
    )
    result = assign_shards(
        create_local_df(spark, rows, "doc_id long, size long"), n_shards, "size"
    )
    assert_same_rows(collect_tuples(result), reference_shards(rows, n_shards))
    assert not re.search("Python|Arrow|SinglePartition|NestedLoop", final_plan(result))


def test_assigns_shard_and_slot_to_edge_case_rows(spark):
    rows = make_edge_case_rows("long " * 200_000)
    docs = with_clashing_columns(
        create_local_df(spark, rows, SCHEMA), "shard", "slot", "origin", "key0"
    )
    result = assign_shards(docs, 4, line_size("text")).collect()
    doc_sizes = [(doc_id, len((text or "").encode()) + 1) for doc_id, text in rows]
    assert_same_rows(
        [(row.doc_id, *row[-2:]) for row in result],
        [(r[0], *r[2:]) for r in reference_shards(doc_sizes, 4)],
    )
    assert input_columns_preserved(result)


def test_empty_table_zero_total_size_and_invalid_shard_count(spark):
    assert assign_shards(table(spark, []), 3, line_size("text")).collect() == []
    invalid_sizes_df = create_local_df(
        spark, [(1, None), (2, -4)], "doc_id long, size long"
    )
    assert sorted(collect_tuples(assign_shards(invalid_sizes_df, 3, "size"))) == [
        (1, None, 0, 0),
        (2, -4, 0, 1),
    ]
    with pytest.raises(ValueError, match="n_shards"):
        assign_shards(invalid_sizes_df, 0, "size")


def test_written_shards_contain_consecutive_documents(spark, tmp_path):
    output_dir = write_shards(table(spark, ["same size"] * 12), tmp_path, 3)
    assert sorted(collect_tuples(spark.read.parquet(f"{output_dir}/shard=1"))) == [
        (4 + i, "same size", i) for i in range(4)
    ]


def test_sample_document_shards_match_reference_sql(
    spark, sample_dir, sample_documents
):
    result = queries.balanced_shards(spark, sample_dir).collect()
    expected = duckdb.read_parquet(f"{sample_dir}/documents.parquet").query(
        "documents", queries.BALANCED_SHARDS_SQL
    )
    assert sorted(
        (row.doc_id, row.size, row.shard, row.slot) for row in result
    ) == sorted(expected.fetchall())
    assert all(
        row.text_crc32
        == zlib.crc32((sample_documents[row.doc_id]["text"] or "").encode())
        for row in result
    )
