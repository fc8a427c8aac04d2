import random
import shutil
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest

from reelscope.llm import queries
from reelscope.llm.records import (
    frame_record,
    parse_record,
    read_records,
    write_documents,
    write_sequences,
)
from reelscope.storage.frames import create_local_df
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    SCHEMA,
    make_edge_case_rows,
    random_prose,
    table,
    with_clashing_columns,
)


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def make_sequences_df(spark, rows):
    return create_local_df(
        spark,
        [(key, ids and as_bytes(ids)) for key, ids in rows],
        "sequence_id long, ids binary",
    )


def scan_without_index(output_dir):
    """Yield each record's ID and tokens, relying only on the documented file format."""

    def masked_crc(data):
        crc = zlib.crc32(data)
        return ((crc >> 15) + (crc % 2**15 << 17) + 0xA282EAD8) % 2**32

    data = b"".join(
        path.read_bytes() for path in sorted(Path(output_dir, "data").iterdir())
    )
    offset = 0
    while offset < len(data):
        length, length_crc = struct.unpack_from("<QI", data, offset)
        payload, payload_crc = struct.unpack_from(f"<{length}sI", data, offset + 12)
        assert (length_crc, payload_crc) == (
            masked_crc(data[offset : offset + 8]),
            masked_crc(payload),
        )
        key, has_key, width = struct.unpack_from("<qBB", payload)
        yield key if has_key else None, as_bytes(
            np.frombuffer(payload[10:], f"<u{width}")
        )
        offset += 16 + length


def test_edge_case_rows_round_trip_in_order(
    spark, configure, tmp_path, tokenizer_path, tokenize
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(1)
    rows = (
        make_edge_case_rows(
            random_prose(rng, 200) * 300, *[random_prose(rng, 30) for _ in range(60)]
        )
        + [(20, "hot")] * 40
    )
    docs = with_clashing_columns(
        create_local_df(spark, rng.sample(rows, len(rows)), SCHEMA), "value", "origin"
    )
    output_dir = write_documents(
        docs, tmp_path / "with space", tokenizer_path, end_id=2
    )

    result = read_records(spark, tmp_path / "with space").collect()
    assert_same_rows(
        [row[2:] for row in result],
        [(i, as_bytes(tokenize(text) + [2])) for i, text in rows],
    )
    assert [row.id for row in result] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
    ]
    token_offsets = accumulate((len(row.ids) // 4 for row in result[:-1]), initial=0)
    assert [row[:2] for row in result] == list(enumerate(token_offsets))
    assert list(scan_without_index(output_dir)) == [row[2:] for row in result]
    assert len(list(Path(output_dir, "data").iterdir())) > 1


def test_shuffled_reads_are_deterministic_and_ignore_orphan_files(spark, tmp_path):
    rows = [(i, [i, 2**16 + i] if i % 2 else [i]) for i in range(50)] + [(50, None)]
    (part_file,) = Path(
        write_sequences(make_sequences_df(spark, rows), tmp_path), "data"
    ).iterdir()
    shutil.copy(part_file, part_file.with_name("part-0000000000-stray.rec"))

    unshuffled, seed_1, seed_1_rerun, seed_2 = (
        collect_tuples(read_records(spark, tmp_path, seed)) for seed in (None, 1, 1, 2)
    )
    assert [row[2:] for row in unshuffled] == [
        (key, as_bytes(ids or [])) for key, ids in rows
    ]
    assert (
        unshuffled != seed_1 == seed_1_rerun != seed_2
        and sorted(seed_1) == sorted(seed_2) == unshuffled
    )


def test_detects_truncation_and_corruption_of_any_byte():
    frame = frame_record(-3, as_bytes([1, 2, 70_000]))
    assert parse_record(frame) == (-3, as_bytes([1, 2, 70_000]))
    # Deliberately corrupt the frame: truncate it, or flip one bit in each byte in turn.
    for corrupted in [
        frame[:-1],
        *(
            frame[:i] + bytes([frame[i] ^ 1]) + frame[i + 1 :]
            for i in range(len(frame))
        ),
    ]:
        with pytest.raises(ValueError, match="damaged"):
            parse_record(corrupted)


def test_empty_table_replaces_previous_version(spark, tmp_path, tokenizer_path):
    write_sequences(make_sequences_df(spark, [(1, [5])]), tmp_path)
    write_documents(table(spark, []), tmp_path, tokenizer_path, end_id=2)
    assert read_records(spark, tmp_path).collect() == []


def test_sample_documents_round_trip(spark, sample_dir, sample_documents, tokenize):
    expected, token_offset = [], 0
    for doc_id in sorted(sample_documents):
        ids = tokenize(sample_documents[doc_id]["text"]) + [2]
        expected.append((doc_id, token_offset, len(ids), zlib.crc32(as_bytes(ids))))
        token_offset += len(ids)
    assert (
        collect_tuples(queries.token_record_round_trip(spark, sample_dir)) == expected
    )
