"""Read and write token ids as length-delimited binary records, with an offset index for random access.

Each output version contains:

    data/part-*.rec   the records, globally sorted across files
    index/            Parquet: each record's file, byte offset, size and position within the file
    files/            Parquet: cumulative record and token counts preceding each file

Records use TFRecord framing, but with zlib's CRC-32. All numbers are little-endian:

    uint64 length | uint32 masked CRC of the length | payload | uint32 masked CRC of the payload
    payload:  int64 id | uint8 has-id flag | uint8 bytes per token (2 or 4) | tokens

Each task attempt writes its own file, and only the attempt that Spark commits is indexed. A lost executor
can therefore leave an orphaned file, but never a corrupt or duplicate record.
"""

import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.columns import as_column
from reelscope.llm.batches import (
    SLICE_BYTES,
    Kernel,
    to_arrow_text,
    sizes_to_offsets,
    slice_by_size,
    slice_by_bytes,
)
from reelscope.llm.rows import range_partition_and_sort
from reelscope.llm.tokens import ENCODE_BYTES, ID_TYPE, load_tokenizer
from reelscope.storage import files
from reelscope.storage.frames import create_local_df, write_table
from reelscope.storage.versions import VersionedFolder

HEAD_FORMAT = "<q?B"
CRC_MASK_DELTA = 0xA282EAD8
INDEX_SCHEMA = (
    "file string, offset long, size long, record long, start long, n_tokens long"
)
FILES_SCHEMA = "file string, records_before long, tokens_before long"


def write_documents(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> str:
    """Tokenize documents, write them in ascending id order as a new version under `path`, and return its path.

    Each document, regardless of length, is one record ending in `end_id`. Null or empty text yields only
    `end_id`. Null ids sort last, ties are broken by a hash of the text, and duplicate rows are preserved.
    Empty input produces an empty index. Other columns are ignored.
    """
    texts = docs.select(
        as_column(id_col).cast("long").alias("id"),
        to_arrow_text(text_col).alias("value"),
    )
    suffix = end_id.to_bytes(ID_TYPE.itemsize, "little")
    return _publish(
        texts, path, load_tokenizer(docs.sparkSession, tokenizer_path), suffix
    )


def write_sequences(
    sequences: DataFrame, path: str, id_col: str = "sequence_id", ids_col: str = "ids"
) -> str:
    """Write already tokenized rows, such as packed sequences, as a new version under `path` and return its path.

    A null in `ids_col` yields an empty record. Sorting scans the input twice, so materialize it first if it
    is expensive to compute.
    """
    ids = F.coalesce(as_column(ids_col), F.lit(b""))
    df = sequences.select(
        as_column(id_col).cast("long").alias("id"), ids.alias("value")
    )
    return _publish(df, path, lambda: lambda values: values, b"")


def read_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read the current version under `path` as `position` (0-based), `start` (global token offset), `id` and `ids`.

    Rows are returned in file order, or in a deterministic random order if `shuffle_seed` is set. Only the
    index is shuffled; tasks then seek to their records. A checksum mismatch raises ValueError.
    """
    folder = VersionedFolder(spark, path).current_path()
    data_uri = files.qualified_uri(spark, files.join(folder, "data"))
    index = spark.read.schema(INDEX_SCHEMA).parquet(files.join(folder, "index"))
    file_offsets = spark.read.schema(FILES_SCHEMA).parquet(files.join(folder, "files"))
    # Small enough to broadcast: one row per writer task.
    index = index.join(F.broadcast(file_offsets), "file").withColumns(
        {
            "position": F.col("records_before") + F.col("record"),
            "start": F.col("tokens_before") + F.col("start"),
        }
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, data_path = _file_system(data_uri)
        for rows in (
            batch[part]
            for batch in batches
            for part in slice_by_size(batch["size"].to_numpy(), SLICE_BYTES)
        ):
            keys, ids = zip(
                *map(parse_record, _read_frames(file_system, data_path, rows)),
                strict=True,
            )
            parsed = {
                "id": pa.array(keys, pa.int64()),
                "ids": pa.array(ids, pa.binary()),
            }
            yield pa.record_batch(
                {"position": rows["position"], "start": rows["start"]} | parsed
            )

    sort_key = (
        F.col("position")
        if shuffle_seed is None
        else F.xxhash64(F.lit(shuffle_seed), "position")
    )
    sorted_index = index.repartitionByRange(
        max(file_offsets.count(), 1), sort_key
    ).sortWithinPartitions(sort_key)
    entries = sorted_index.select("position", "start", "file", "offset", "size")
    return entries.mapInArrow(
        read_partition, "position long, start long, id long, ids binary"
    )


def frame_record(key: int | None, ids: bytes) -> bytes:
    """Serialize one framed record. Tokens are stored as uint16 if they all fit, otherwise as uint32."""
    tokens = np.frombuffer(ids, ID_TYPE)
    width = 2 if tokens.max(initial=0) < 2**16 else 4
    payload = (
        struct.pack(HEAD_FORMAT, key or 0, key is not None, width)
        + tokens.astype(f"<u{width}").tobytes()
    )
    length = struct.pack("<Q", len(payload))
    return b"".join([length, _masked_crc(length), payload, _masked_crc(payload)])


def parse_record(frame: bytes) -> tuple[int | None, bytes]:
    """Validate a framed record and return its id and 32-bit tokens."""
    length, payload = frame[:8], frame[12:-4]
    if frame[8:12] != _masked_crc(length) or length != struct.pack("<Q", len(payload)):
        raise ValueError("A record's length is damaged")
    if frame[-4:] != _masked_crc(payload):
        raise ValueError("A record's payload is damaged")
    key, has_key, width = struct.unpack_from(HEAD_FORMAT, payload)
    tokens = np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(HEAD_FORMAT))
    return key if has_key else None, tokens.astype(ID_TYPE).tobytes()


def _masked_crc(data: bytes) -> bytes:
    """Return a rotated and offset CRC-32. An unmasked CRC is weak on data that contains CRCs or is all zeros."""
    crc = zlib.crc32(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + CRC_MASK_DELTA) % 2**32)


def _publish(
    df: DataFrame, path: str, make_encoder: Callable[[], Kernel], suffix: bytes
) -> str:
    spark = df.sparkSession
    with VersionedFolder(spark, path).new_version() as folder:
        data_uri = files.qualified_uri(spark, files.join(folder, "data"))
        ordered = range_partition_and_sort(
            df, [F.asc_nulls_last("id"), F.xxhash64("value")]
        )
        entries = ordered.mapInArrow(
            lambda batches: _write_file(batches, data_uri, make_encoder, suffix),
            INDEX_SCHEMA,
        )
        index = write_table(entries, files.join(folder, "index"))

        file_offsets, records_before, tokens_before = [], 0, 0
        for file, n_records, n_tokens in sorted(
            index.groupBy("file").agg(F.count("*"), F.sum("n_tokens")).collect()
        ):
            file_offsets.append((file, records_before, tokens_before))
            records_before, tokens_before = (
                records_before + n_records,
                tokens_before + n_tokens,
            )
        create_local_df(spark, file_offsets, FILES_SCHEMA).coalesce(1).write.parquet(
            files.join(folder, "files")
        )
    return folder


def _write_file(
    batches: Iterator[pa.RecordBatch],
    data_uri: str,
    make_encoder: Callable[[], Kernel],
    suffix: bytes,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records to a new file, and yield their index entries."""
    first = next(batches, None)
    if first is None:
        return
    encode, (file_system, data_path) = make_encoder(), _file_system(data_uri)
    file_name = f"part-{TaskContext.get().partitionId():010d}-{uuid.uuid4().hex}.rec"
    n_bytes = n_records = n_tokens = 0
    file_system.create_dir(data_path)
    with file_system.open_output_stream(f"{data_path}/{file_name}") as file:
        for rows in (
            batch[part]
            for batch in chain([first], batches)
            for part in slice_by_bytes(batch["value"], ENCODE_BYTES)
        ):
            sequences = [ids + suffix for ids in encode(rows["value"]).to_pylist()]
            frames = list(map(frame_record, rows["id"].to_pylist(), sequences))
            file.write(b"".join(frames))

            offsets = n_bytes + sizes_to_offsets([len(frame) for frame in frames])
            starts = n_tokens + sizes_to_offsets(
                [len(ids) // ID_TYPE.itemsize for ids in sequences]
            )
            entries = {
                "file": pa.repeat(file_name, len(rows)),
                "offset": offsets[:-1],
                "size": np.diff(offsets),
            }
            entries |= {
                "record": n_records + np.arange(len(rows)),
                "start": starts[:-1],
                "n_tokens": np.diff(starts),
            }
            yield pa.record_batch(entries)
            n_bytes, n_records, n_tokens = (
                offsets[-1],
                n_records + len(rows),
                starts[-1],
            )


def _read_frames(
    file_system: FileSystem, data_path: str, entries: pa.RecordBatch
) -> Iterator[bytes]:
    """Yield the frame for each index entry, coalescing contiguous byte ranges in a file into a single read."""
    file_names = entries["file"].to_numpy(zero_copy_only=False)
    offsets = entries["offset"].to_numpy()
    sizes = entries["size"].to_numpy()
    run_starts = (
        np.flatnonzero(
            (file_names[1:] != file_names[:-1])
            | (offsets[1:] != offsets[:-1] + sizes[:-1])
        )
        + 1
    )
    for run in np.split(np.arange(len(entries)), run_starts):
        bounds = sizes_to_offsets(sizes[run])
        with file_system.open_input_file(f"{data_path}/{file_names[run[0]]}") as file:
            data = file.read_at(bounds[-1], offsets[run[0]])
        yield from (
            data[start:stop]
            for start, stop in zip(bounds[:-1], bounds[1:], strict=True)
        )


def _file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
