"""Reassemble multiline CSV records from numbered lines that were split at line breaks inside quotes.

Whether a line starts inside quotes depends on all preceding lines. There are only two possible start states,
so each block of lines is evaluated for both, and the driver resolves the actual state from one row per block.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.operators.joins import join_lookup
from reelscope.sources.csv_lines import (
    UNCLOSED_QUOTE_PATTERN,
    FIELD_PATTERN,
    QUOTED_CONTENT_PATTERN,
)
from reelscope.storage.frames import create_local_df
from reelscope.storage.scratch import materialize_to_scratch

INITIAL_QUOTE_STATES = {"from_outside": False, "from_inside": True}


def reassemble_records(lines_df: DataFrame, header: str) -> DataFrame:
    """Group rows of `line_no` and `line` into records with `first_line_no`, `is_closed` and their ordered `lines`.

    A header line or the end of the input terminates an unclosed record. Because its length is unbounded, such a
    record is returned as one row per line. Headers and blank lines between records are dropped.
    """
    marked_df = _mark_record_boundaries(lines_df, header).filter(
        (F.col("line") != header) & (F.col("continues") | (F.trim("line") != ""))
    )
    numbered_line = F.struct("line_no", "line")
    is_closed = ~F.col("stays_open")
    is_fragment = F.col("continues") | F.col("stays_open")
    single_line_df = marked_df.filter(~is_fragment).select(
        "first_line_no", F.lit(True), F.array(numbered_line)
    )

    record_ends_df = marked_df.filter(is_fragment & is_closed).select(
        "first_line_no", is_closed.alias("is_closed")
    )
    fragments_df = join_lookup(
        marked_df.filter(is_fragment), record_ends_df, ["first_line_no"]
    )
    reassembled_df = (
        fragments_df.filter("is_closed")
        .groupBy("first_line_no", "is_closed")
        .agg(F.sort_array(F.collect_list(numbered_line)))
    )
    unclosed_df = fragments_df.filter(F.col("is_closed").isNull()).select(
        "first_line_no", F.lit(False), F.array(numbered_line)
    )
    return (
        single_line_df.union(reassembled_df)
        .union(unclosed_df)
        .toDF("first_line_no", "is_closed", "lines")
    )


def parse_record_fields(lines: Column) -> Column:
    """Parse a record's `lines` into an array of unquoted, unescaped fields. Empty fields become null."""
    quoted_pattern = rf'(?s)\A"({QUOTED_CONTENT_PATTERN})"(.*)'

    def parse_field(field: Column) -> Column:
        unescaped = F.regexp_replace(
            F.regexp_extract(field, quoted_pattern, 1), r'\\(["\\])', "$1"
        )
        unquoted = F.when(
            field.startswith('"'),
            F.concat(unescaped, F.regexp_extract(field, quoted_pattern, 2)),
        ).otherwise(field)
        return F.when(~field.isin("", '""'), unquoted)

    text = F.concat(F.lit(","), F.array_join(lines["line"], "\n"))
    return F.transform(
        F.regexp_extract_all(text, F.lit(f"(?s),({FIELD_PATTERN})"), 1), parse_field
    )


def _mark_record_boundaries(lines_df: DataFrame, header: str) -> DataFrame:
    """Flag lines that start (`continues`) or end (`stays_open`) inside quotes, and add the record's `first_line_no`."""
    line = F.col("line")
    is_data = F.col("line") != header
    transitions = {
        "opens": is_data & line.rlike(UNCLOSED_QUOTE_PATTERN),
        "keeps_open": is_data
        & F.concat(F.lit('"'), line).rlike(UNCLOSED_QUOTE_PATTERN),
    }
    opens_quote = F.col("opens")
    keeps_quote_open = F.col("keeps_open")
    ordered_window = Window.partitionBy("block").orderBy("line_no")
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    # Each line preserves, toggles or sets the quote state. `anchor` is the last state set, XORed with its toggle parity.
    states_df = (
        _assign_blocks(lines_df)
        .withColumns(transitions)
        .withColumn(
            "flipped",
            F.count_if(opens_quote & ~keeps_quote_open).over(cumulative_window) % 2
            == 1,
        )
        .withColumn(
            "anchor",
            F.last(
                F.when(
                    opens_quote == keeps_quote_open, opens_quote != F.col("flipped")
                ),
                True,
            ).over(cumulative_window),
        )
    )
    for name, initial_state in INITIAL_QUOTE_STATES.items():
        states_df = (
            states_df.withColumn(
                "stays_open",
                F.coalesce("anchor", F.lit(initial_state)) != F.col("flipped"),
            )
            .withColumn(
                "continues", F.lag("stays_open", 1, initial_state).over(ordered_window)
            )
            .withColumn(
                "start",
                F.max(F.when(~F.col("continues"), F.col("line_no"))).over(
                    cumulative_window
                ),
            )
            .withColumn(name, F.struct("continues", "stays_open", "start"))
        )
    states_df = materialize_to_scratch(
        states_df.select("block", "line_no", "line", *INITIAL_QUOTE_STATES)
    )

    block_end_states = (
        states_df.groupBy("block")
        .agg(*[F.max_by(name, "line_no") for name in INITIAL_QUOTE_STATES])
        .collect()
    )
    start_states_df = create_local_df(
        lines_df.sparkSession,
        _resolve_block_start_states(block_end_states),
        "block int, is_open boolean, open_since long",
    )
    resolved_df = states_df.join(F.broadcast(start_states_df), "block")
    state = F.when(F.col("is_open"), F.col("from_inside")).otherwise(
        F.col("from_outside")
    )
    resolved_df = resolved_df.withColumn("state", state)
    first_line_no = F.coalesce("state.start", "open_since").alias("first_line_no")
    return resolved_df.select(
        "line_no", "line", "state.continues", "state.stays_open", first_line_no
    )


def _assign_blocks(lines_df: DataFrame) -> DataFrame:
    """Add a `block` number that buckets the lines into contiguous ranges of similar size, one per shuffle partition."""
    num_blocks = max(
        int(lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2
    )
    boundaries = lines_df.approxQuantile(
        "line_no", [i / num_blocks for i in range(1, num_blocks)], 0.25 / num_blocks
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(set(boundaries)), math.inf],
        inputCol="line_no",
        outputCol="block",
    )
    return bucketizer.transform(lines_df.select("line_no", "line")).withColumn(
        "block", F.col("block").cast("int")
    )


def _resolve_block_start_states(
    block_end_states: Sequence[tuple],
) -> list[tuple[int, bool, int | None]]:
    """Given each block's two possible end states, return whether it starts mid-record and that record's first line."""
    start_states = []
    is_open = False
    record_start = None
    for block, *end_states in sorted(block_end_states):
        start_states.append((block, is_open, record_start))
        end_state = end_states[is_open]
        is_open = end_state.stays_open
        record_start = record_start if end_state.start is None else end_state.start
    return start_states
