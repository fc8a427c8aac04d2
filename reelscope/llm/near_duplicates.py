"""Near-duplicate detection using similarity sketches, LSH banding and exact verification.

1. Sketch every text in a single scan. Documents with identical shingle sets collapse into one node, so exact
   duplicates add no comparison cost.
2. Nodes with the same band key share a bucket, whose most central node is its pivot. All buckets with the same
   pivot form a candidate group. Every candidate pair falls within a group, so pairs are never materialized.
3. Send each group's texts to one task, which compares the full shingle sets and returns only the edges needed
   to connect the matches. Large groups are split into blocks, each of which includes the pivot.
4. Compare the blocks of a group with each other, using two lossless pruning rules. Skip a member if too few
   of its shingles occur in other components, which handles texts that only share a footer. Also skip
   comparisons within the largest component, which handles very large clusters of near duplicates.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.columns import as_column
from reelscope.llm.batches import (
    apply_kernel,
    to_arrow_text,
    sizes_to_offsets,
    to_struct_array,
)
from reelscope.llm.rows import (
    broadcast_if_small,
    text_or_empty,
    unwrap_row,
    with_row_id,
    wrap_row,
)
from reelscope.llm.shingles import (
    ShingleSets,
    band_keys,
    merge_similar,
    similarity_sketches,
)
from reelscope.operators.components import component_labels
from reelscope.operators.joins import join_lookup
from reelscope.operators.ordering import top_n_per_group
from reelscope.storage.scratch import materialize_to_scratch

N_BANDS = 40
MAX_MISS_PROBABILITY = 1e-5
MAX_BAND_WIDTH = 16
BLOCK_BYTES = 2**22
# Fixed overhead added to each text's size, which also caps the number of short texts compared in a block.
BYTES_PER_MEMBER = 2**12
ROW_KEY = ["id_hash", "text_hash"]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near duplicates and return the id, `n_shingles`, `component_id` and `kept` for each row.

    Documents match if the Jaccard similarity of their shingle sets is at least `threshold`. There are no false
    positives, and a pair at the threshold is missed with probability below 1e-5. `component_id` is the smallest
    id in the connected component, and `kept` flags exactly one row with that id per component. `block_bytes`
    is the approximate amount of text compared at a time.

    Texts that are null or have no words match nothing and are kept. Long texts are compared in full. Rows that
    share an id are treated separately, so one of several identical rows is kept. Null ids sort last. Empty
    input produces empty output, and other columns are ignored.
    """
    flagged = _flag_duplicates(
        _add_row_keys(docs, id_col, text_col), shingle_words, threshold, block_bytes
    )
    return flagged.select(
        F.col("id").alias(id_col), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove near duplicates, returning the rows kept by `find_near_duplicates` unchanged."""
    rows = _add_row_keys(docs, id_col, text_col)
    flags_by_key = _flag_duplicates(
        rows, shingle_words, threshold, BLOCK_BYTES
    ).groupBy(*ROW_KEY)
    flags_by_key = flags_by_key.agg(
        F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay")
    )
    duplicate_keys = materialize_to_scratch(flags_by_key.filter(~F.col("all_stay")))
    deduplicated = rows.join(
        broadcast_if_small(duplicate_keys), ROW_KEY, "left_anti"
    ).select("row")

    keep_one_keys = duplicate_keys.filter("one_stays")
    if not keep_one_keys.isEmpty():
        copies = rows.join(broadcast_if_small(keep_one_keys), ROW_KEY, "left_semi")
        deduplicated = deduplicated.union(
            top_n_per_group(copies, ROW_KEY, [F.xxhash64(F.to_json("row"))], 1).select(
                "row"
            )
        )
    return unwrap_row(deduplicated)


def band_width(threshold: float) -> int:
    """Return the largest number of bins per band that meets `MAX_MISS_PROBABILITY` for pairs at the threshold."""
    widths = [
        w
        for w in range(1, MAX_BAND_WIDTH + 1)
        if (1 - threshold**w) ** N_BANDS <= MAX_MISS_PROBABILITY
    ]
    if not widths or threshold > 1:
        raise ValueError("threshold must lie above 0.25 and be at most 1")
    return widths[-1]


def _add_row_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    doc_id = as_column(id_col)
    text = text_or_empty(text_col)
    return wrap_row(
        docs,
        id=doc_id,
        text=text,
        id_hash=F.xxhash64(doc_id),
        text_hash=F.xxhash64(text),
    )


def _flag_duplicates(
    rows: DataFrame, shingle_words: int, threshold: float, block_bytes: int
) -> DataFrame:
    sketch = _sketch(shingle_words, band_width(threshold))
    sketches = with_row_id(
        rows.select("id", *ROW_KEY, sketch.alias("sketch")).select(
            "id", *ROW_KEY, "sketch.*"
        )
    )
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    nodes = non_empty.groupBy("fingerprint").agg(
        F.min("serial").alias("node"), F.first("bands").alias("bands")
    )

    candidate_groups = materialize_to_scratch(_build_candidate_groups(nodes))
    candidate_keys = sketches.select(F.col("serial").alias("node"), *ROW_KEY).join(
        candidate_groups, "node", "left_semi"
    )
    texts = rows.join(
        broadcast_if_small(materialize_to_scratch(candidate_keys)), ROW_KEY
    ).select("node", to_arrow_text("text").alias("text"))
    texts = materialize_to_scratch(
        texts.dropDuplicates(["node"]).withColumn(
            "load", F.octet_length("text") + BYTES_PER_MEMBER
        )
    )
    labels = _CandidateVerifier(texts, shingle_words, threshold, block_bytes).labels(
        candidate_groups
    )

    labelled = join_lookup(sketches.drop("bands"), nodes.drop("bands"), ["fingerprint"])
    labelled = join_lookup(
        labelled.withColumn("node", F.coalesce("node", "serial")), labels, ["node"]
    )
    label = F.coalesce("label", "node").alias("label")
    labelled = materialize_to_scratch(
        labelled.select("id", *ROW_KEY, "serial", "n_shingles", label)
    )
    sort_key = F.struct(F.col("id").isNull(), "id", "text_hash", "serial")
    representatives = labelled.groupBy("label").agg(F.min(sort_key).alias("first"))
    result_cols = {
        "component_id": F.col("first.id"),
        "kept": F.col("first.serial") == F.col("serial"),
    }
    return join_lookup(labelled, representatives, ["label"]).withColumns(result_cols)


def _sketch(shingle_words: int, width: int) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.hashed(texts, shingle_words)
        keys = band_keys(similarity_sketches(sets, N_BANDS * width), N_BANDS)
        bands = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * N_BANDS, keys.ravel()
        )
        return to_struct_array(
            n_shingles=sets.sizes,
            fingerprint=pa.array(sets.fingerprints()),
            bands=bands,
        )

    result_type = "struct<n_shingles: long, fingerprint: binary, bands: array<long>>"
    return apply_kernel(lambda: compute_sketches, to_arrow_text("text"), result_type)


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Pair each `pivot` with every `node` in its buckets, including itself. Single-node buckets are dropped.

    The pivot is the node with the largest total size over its shared buckets. Among edited copies this is the
    original document, which matches all of them even when they do not match each other.
    """
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    bucket_sizes = node_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    collisions = materialize_to_scratch(
        join_lookup(node_buckets, bucket_sizes, ["bucket"], "inner")
    )
    centrality = collisions.join(
        collisions.groupBy("node").agg(F.sum("count").alias("company")), "node"
    )
    pivots = centrality.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("pivot")
    )
    return (
        join_lookup(collisions, pivots, ["bucket"]).select("pivot", "node").distinct()
    )


class _CandidateVerifier:
    """Compares the `texts` of candidate nodes in tiles, each covering one or two blocks of a candidate group."""

    def __init__(
        self, texts: DataFrame, shingle_words: int, threshold: float, block_bytes: int
    ) -> None:
        self.texts = texts
        self.shingle_words = shingle_words
        self.block_bytes = block_bytes
        self.threshold = Fraction(threshold).limit_denominator(10**6)

    def labels(self, candidate_groups: DataFrame) -> DataFrame:
        """Return each matched `node` with the unique `label` of its connected component."""
        members = candidate_groups.join(self.texts.select("node", "load"), "node")
        block_counts = members.groupBy("pivot").agg(
            self._blocks(F.col("node") != F.col("pivot")).alias("n_blocks")
        )
        members = materialize_to_scratch(join_lookup(members, block_counts, ["pivot"]))

        node = F.col("node")
        blocks = F.when(
            node == F.col("pivot"), _index_range(F.col("n_blocks"))
        ).otherwise(F.array(_assign_block("n_blocks")))
        tiles = members.withColumns({"label": node, "side": node}).withColumn(
            "tile", F.explode(blocks)
        )
        labels = component_labels(self._links(tiles))
        split_groups = members.filter(F.col("n_blocks") > 1)
        if split_groups.isEmpty():
            return labels

        labels = materialize_to_scratch(labels)
        split_groups = split_groups.join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )
        candidates = materialize_to_scratch(
            self._hopeful(materialize_to_scratch(split_groups))
        )
        if candidates.isEmpty():
            return labels
        cross_edges = self._links(self._cross_tiles(candidates))
        return (
            labels
            if cross_edges.isEmpty()
            else component_labels(cross_edges.union(labels.filter("node != label")))
        )

    def _hopeful(self, members: DataFrame) -> DataFrame:
        """Return the members that share enough shingles with other components to possibly reach the threshold."""
        shingle_words = self.shingle_words
        is_mixed = (F.min("label") < F.max("label")).alias("mixed")

        def hash_shingles(texts: pa.Array) -> pa.Array:
            sets = ShingleSets.hashed(texts, shingle_words)
            return pa.ListArray.from_arrays(
                sizes_to_offsets(sets.sizes), sets.members.view(np.int64)
            )

        members = join_lookup(
            members,
            members.groupBy("pivot").agg(is_mixed).filter("mixed"),
            ["pivot"],
            "left_semi",
        )
        nodes = members.select("node", "label").distinct().join(self.texts, "node")
        shingles = apply_kernel(
            lambda: hash_shingles, F.col("text"), "array<long>"
        ).alias("shingles")
        sets = materialize_to_scratch(
            nodes.select("node", "label", shingles).withColumn(
                "size", F.size("shingles")
            )
        )
        node_shingles = sets.select(
            "node", "label", "size", F.explode("shingles").alias("shingle")
        )
        shared = join_lookup(
            node_shingles,
            node_shingles.groupBy("shingle").agg(is_mixed).filter("mixed"),
            ["shingle"],
            "left_semi",
        )
        meets_threshold = (
            F.col("count") * self.threshold.denominator
            >= F.col("size").cast("long") * self.threshold.numerator
        )
        return members.join(
            shared.groupBy("node", "size").count().filter(meets_threshold),
            "node",
            "left_semi",
        )

    def _cross_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles that pair each non-core block with every block in its group, including itself.

        The core is the group's largest component by `load`.
        """
        component_sizes = members.groupBy("pivot", "label").agg(
            F.sum("load").alias("load")
        )
        cores = component_sizes.groupBy("pivot").agg(
            F.max(F.struct("load", "label"))["label"].alias("core")
        )
        members = join_lookup(members, cores, ["pivot"])
        in_core = F.col("label") == F.col("core")
        count_exprs = [
            self._blocks(~in_core).alias("n_outer"),
            self._blocks(in_core).alias("n_core"),
        ]
        block_counts = members.groupBy("pivot").agg(*count_exprs)

        n_outer, side = F.col("n_outer"), F.col("side")
        assigned = join_lookup(members, block_counts, ["pivot"]).filter(n_outer > 0)
        assigned = assigned.withColumn(
            "side",
            F.when(in_core, n_outer + _assign_block("n_core")).otherwise(
                _assign_block("n_outer")
            ),
        )
        n_pairs = F.when(in_core, n_outer).otherwise(n_outer + F.col("n_core"))
        pairs = assigned.withColumn("other", F.explode(_index_range(n_pairs)))
        tile = F.shiftleft(F.least(side, "other"), 32) + F.greatest(side, "other")
        return pairs.withColumns(
            {
                "tile": tile,
                "side": F.when(side == F.col("other"), F.col("node")).otherwise(side),
            }
        )

    def _blocks(self, condition: Column) -> Column:
        total_bytes = F.coalesce(F.sum(F.when(condition, F.col("load"))), F.lit(0))
        return F.least(F.ceil(total_bytes / self.block_bytes), F.count_if(condition))

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Return edges from `low` to `high` labels that connect the similar texts within each tile."""
        shingle_words = self.shingle_words
        threshold = self.threshold

        def verify_tile(tile: pa.Table) -> pa.Table:
            sets = ShingleSets.numbered(tile["text"].combine_chunks(), shingle_words)
            labels = tile["label"].to_numpy()
            merged = merge_similar(sets, labels, tile["side"].to_numpy(), threshold)
            return pa.table(
                {"low": merged[merged != labels], "high": labels[merged != labels]}
            )

        tile_texts = tiles.select("pivot", "tile", "node", "label", "side").join(
            self.texts.select("node", "text"), "node"
        )
        return materialize_to_scratch(
            tile_texts.groupBy("pivot", "tile")
            .applyInArrow(verify_tile, "low long, high long")
            .distinct()
        )


def _assign_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("pivot", "node"), F.col(n_blocks_col))


def _index_range(stop: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), stop - 1)
