"""Pack documents into training sequences using minimum bin slack bin packing.

Documents are hash-partitioned into pools of a few megabytes, which also mixes their sources. Within a pool,
each document is split into full sequences and a remainder. The remainders are then packed one sequence at a
time to minimise unused capacity. Texts are shuffled once; tokens are never shuffled.
"""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelscope.functions.columns import as_column
from reelscope.llm.batches import to_arrow_text, slice_by_bytes
from reelscope.llm.tokens import ENCODE_BYTES, ID_TYPE, load_tokenizer

POOL_BYTES = 2**22
# Fixed overhead added to each document's text size, which caps the number of short documents in a pool.
BYTES_PER_DOCUMENT = 64
POOL_SHIFT = 32
BYTES_PER_TOKEN = ID_TYPE.itemsize
SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


class Piece(NamedTuple):
    """A document slice of `length` tokens beginning at `start`. `doc_ids` holds the whole document's token ids."""

    doc_id: int | None
    doc_ids: bytes
    start: int
    length: int

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(length=length), self._replace(
            start=self.start + length, length=self.length - length
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    max_slack: float = 0.02,
    id_col: str = "doc_id",
    text_col: str = "text",
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Return one row per packed sequence: `sequence_id`, `n_tokens` (up to `capacity`), unpadded `ids` and `pieces`.

    `end_id` is appended to each document, and every token belongs to exactly one piece. If the best packing
    still leaves more than the fraction `max_slack` of a sequence empty, for example when all documents have the
    same length, those remainders are split again to fill the gaps. Set `max_slack` to 1 to disable this. Sequence
    ids are unique but not consecutive. The result does not depend on input order or partitioning.

    A null or empty text produces only `end_id`, and a long text spans multiple sequences. Duplicate rows and null
    ids are packed like any other row. Empty input produces empty output, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    make_encoder = load_tokenizer(docs.sparkSession, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))
    end_token = end_id.to_bytes(BYTES_PER_TOKEN, "little")

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, Piece]]:
        encode = None
        for rows in (
            batch[part]
            for batch in batches
            for part in slice_by_bytes(batch["text"], ENCODE_BYTES)
        ):
            encode = encode or make_encoder()
            columns = (
                rows["pool"].to_pylist(),
                rows["id"].to_pylist(),
                encode(rows["text"]).to_pylist(),
            )
            for pool, doc_id, token_ids in zip(*columns, strict=True):
                yield pool, Piece(
                    doc_id,
                    token_ids + end_token,
                    0,
                    len(token_ids) // BYTES_PER_TOKEN + 1,
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool, pool_docs in groupby(tokenize_batches(batches), itemgetter(0)):
            sequence_ids = count(pool << POOL_SHIFT)
            # A pool exceeds this token limit only if a row is heavily duplicated or very long.
            for doc_batch in _batch_documents(
                map(itemgetter(1), pool_docs), 2 * pool_bytes
            ):
                sequences = pack_sequences(
                    doc_batch, capacity, int(max_slack * capacity)
                )
                yield pa.RecordBatch.from_pylist(
                    [_sequence_row(next(sequence_ids), pieces) for pieces in sequences],
                    schema,
                )

    texts = docs.select(
        as_column(id_col).cast("long").alias("id"),
        to_arrow_text(text_col).alias("text"),
    )
    total_bytes = (
        texts.agg(
            F.sum(F.octet_length("text").cast("long") + BYTES_PER_DOCUMENT)
        ).first()[0]
        or 1
    )
    n_pools = math.ceil(total_bytes / pool_bytes)
    n_tasks = min(
        n_pools, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    pooled = texts.withColumn("lot", F.xxhash64("id", "text")).withColumn(
        "pool", F.pmod("lot", n_pools).cast("int")
    )
    # Assign pools to tasks round-robin. Hash partitioning would give some tasks several times as many as others.
    return (
        pooled.repartitionById(n_tasks, "pool")
        .sortWithinPartitions("pool", "lot")
        .mapInArrow(pack_partition, SEQUENCE_SCHEMA)
    )


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with `ids` sliced to that piece's tokens."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    start_byte = (F.col("offset") * BYTES_PER_TOKEN + 1).cast("int")
    n_bytes = (F.col("length") * BYTES_PER_TOKEN).cast("int")
    return pieces.withColumn("ids", F.substr("ids", start_byte, n_bytes))


def pack_sequences(
    documents: Iterable[Piece], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    """Yield each sequence's pieces, starting from the longest unused remainder and filling with `find_best_fill`."""
    pieces_by_length = defaultdict(list)
    for remainder in documents:
        while remainder.length > capacity:
            full_piece, remainder = remainder.split(capacity)
            yield [full_piece]
        pieces_by_length[remainder.length].append(remainder)
    counts = Counter(
        {length: len(pieces) for length, pieces in pieces_by_length.items()}
    )
    lengths = sorted(counts)

    def pop_piece(length: int) -> Piece:
        counts[length] -= 1
        if not counts[length]:
            del lengths[bisect_right(lengths, length) - 1]
        return pieces_by_length[length].pop()

    underfilled = []
    while lengths:
        longest = pop_piece(lengths[-1])
        fill_lengths = find_best_fill(lengths, counts, capacity - longest.length)
        pieces = [longest, *map(pop_piece, fill_lengths)]
        if capacity - longest.length - sum(fill_lengths) > max_slack:
            underfilled.append(pieces)
        else:
            yield pieces
    repacked = list(
        _pack_sequentially(
            [piece for pieces in underfilled for piece in pieces], capacity
        )
    )
    yield from repacked if len(repacked) < len(underfilled) else underfilled


def find_best_fill(lengths: list[int], counts: Counter, max_total: int) -> list[int]:
    """Return the multiset of `lengths`, limited by `counts`, with the largest sum not exceeding `max_total`.

    `lengths` must be sorted ascending. This solves bounded subset sum with a bitset: bit s of `reachable` is set
    if the lengths tried so far can sum to s. Long pieces are tried first, and backtracking uses as few short
    pieces as possible to save them for gaps in later sequences.
    """
    mask = (2 << max_total) - 1
    reachable = 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, max_total)]):
        steps.append((length, reachable))
        for _ in range(min(counts[length], max_total // length)):
            reachable |= (reachable << length) & mask
        if reachable >> max_total:
            break

    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected[::-1]


def _pack_sequentially(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Concatenate pieces in order, splitting them at sequence boundaries."""
    sequence, free_space = [], capacity
    for remainder in pieces:
        while remainder.length:
            head, remainder = remainder.split(min(free_space, remainder.length))
            sequence.append(head)
            free_space -= head.length
            if not free_space:
                yield sequence
                sequence, free_space = [], capacity
    if sequence:
        yield sequence


def _batch_documents(
    documents: Iterable[Piece], max_tokens: int
) -> Iterator[list[Piece]]:
    batch, n_tokens = [], 0
    for document in documents:
        batch.append(document)
        n_tokens += document.length + BYTES_PER_DOCUMENT
        if n_tokens >= max_tokens:
            yield batch
            batch, n_tokens = [], 0
    if batch:
        yield batch


def _sequence_row(sequence_id: int, pieces: list[Piece]) -> dict:
    ids, piece_metadata = bytearray(), []
    for doc_id, token_ids, start, length in pieces:
        piece_metadata.append(
            (
                doc_id,
                start,
                length,
                len(token_ids) // BYTES_PER_TOKEN,
                len(ids) // BYTES_PER_TOKEN,
            )
        )
        ids += token_ids[start * BYTES_PER_TOKEN : (start + length) * BYTES_PER_TOKEN]
    return {
        "sequence_id": sequence_id,
        "n_tokens": len(ids) // BYTES_PER_TOKEN,
        "ids": ids,
        "pieces": piece_metadata,
    }
