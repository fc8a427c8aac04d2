"""Exact top-k Jaccard similarity search over tag sets, without an all-pairs comparison.

Tags are sorted rarest first. A *group* holds the rows that contain a given prefix of `shared` tags. Each row
carries its set `size` and its suffix `rest`, the tags that sort after the prefix. All rows start in one group.
A large group is split into one child group per next tag, plus one for rows that share no further tag. Groups
that are not split are compared pairwise.

A pair of rows gets its true similarity in the group reached through its common tags, and never a higher one in
any other group. A row's top matches across all its groups are therefore its exact nearest neighbors.

Rows in a group with the same suffix and size are deduplicated into one *profile*, which is searched once. This
keeps the groups of frequent tags small, since few tags sort after them. Tags, groups and profiles are identified
by their hashes.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.numbers import number_array
from reelscope.operators.joins import join_lookup
from reelscope.operators.ordering import top_k, top_n_per_group
from reelscope.storage.scratch import materialize_to_scratch

# The profile key: the two halves of a 128-bit hash.
PROFILE = ["profile_a", "profile_b"]
# Only the most frequent tags are ordered by frequency, the others by hash. The order does not affect the result.
RANKED_TAGS = 256
# The number of rows and tags processed per matrix multiplication.
STEP_ROWS, STEP_TAGS = 128, 1024


def most_similar(
    df: DataFrame,
    key: str,
    tags: Column,
    k: int = 5,
    branch_cost: int = 1000,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return up to `k` nearest neighbors per `key`, as `rank`, `similar_id` and Jaccard `similarity`.

    `key` must be unique, and `tags` must be an array without duplicates. Neighbors share at least one tag.
    The search is exact, and ties are broken by the smaller key.

    The other parameters only affect performance: `branch_cost` is the estimated cost, in comparisons, of
    copying a profile into a child group, and groups of more than `tile_rows` profiles are compared in tiles
    of that size.
    """
    hashes = F.sort_array(F.transform(tags, lambda tag: F.xxhash64(tag)))
    rows = materialize_to_scratch(
        df.select(F.col(key).alias("id"), hashes.alias("rest"))
    ).filter(F.size("rest") > 0)
    root_cols = {
        "group": F.lit(0).cast("long"),
        "shared": F.lit(0),
        "size": F.size("rest"),
        "ids": F.array("id"),
    }
    rows = _with_profile(rows.filter(F.col("id").isNotNull()).withColumns(root_cols))
    # Every row also matches itself, so search for k + 1 matches.
    profiles = materialize_to_scratch(
        _profiles(rows.drop("id"), k + 1).withColumn("rest", _encode_rarest_first(rows))
    )
    neighbors = _nearest(profiles, k + 1, branch_cost, tile_rows)

    matches = F.arrays_zip("similar_id", "similarity")
    non_self = F.slice(
        F.filter(matches, lambda match: match["similar_id"] != F.col("id")), 1, k
    )
    ranked = join_lookup(rows, neighbors, PROFILE, "inner").select(
        "id", F.posexplode(non_self).alias("place", "match")
    )
    rank = (F.col("place") + 1).alias("rank")
    return ranked.select(
        F.col("id").alias(key), rank, "match.similar_id", "match.similarity"
    )


def _encode_rarest_first(rows: DataFrame) -> Column:
    """Encode `rest` as sorted codes. The most frequent tags get positive codes that increase with frequency."""
    counts = rows.select(F.explode("rest").alias("tag")).groupBy("tag").count()
    top_tags = [
        row.tag
        for row in top_k(counts, [F.desc("count"), "tag"], RANKED_TAGS).collect()
    ]
    ranks = F.map_from_arrays(
        number_array(top_tags, "bigint"),
        number_array(range(len(top_tags), 0, -1), "bigint"),
    )
    return F.sort_array(
        F.transform("rest", lambda tag: F.coalesce(ranks[tag], tag.bitwiseOR(-(2**63))))
    )


def _with_profile(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: F.xxhash64(F.lit(i), "group", "size", "rest")
            for i, name in enumerate(PROFILE)
        }
    )


def _profiles(rows: DataFrame, places: int) -> DataFrame:
    """Deduplicate to one row per profile, keeping only its `places` smallest `ids`, since ties go to smaller ids."""
    top_rows = top_n_per_group(rows, PROFILE, [F.col("ids")[0]], places)
    ids = F.slice(F.sort_array(F.flatten(F.collect_list("ids"))), 1, places)
    attribute_cols = [name for name in rows.columns if name not in (*PROFILE, "ids")]
    return top_rows.groupBy(*PROFILE, *attribute_cols).agg(ids.alias("ids"))


def _nearest(
    profiles: DataFrame, places: int, branch_cost: int, tile_rows: int
) -> DataFrame:
    """Return each profile's top matches within its group, as the arrays `similar_id` and `similarity`.

    A group is split only if that is cheaper than comparing it pairwise, which avoids enumerating every
    subset of large, heavily overlapping tag sets.
    """
    pair_count = F.pow("count", 2)
    split_cost = (F.sum(F.size("rest") + 1) * branch_cost).alias("fare")
    groups = profiles.groupBy("group").agg(F.count("*").alias("count"), split_cost)
    large_groups = materialize_to_scratch(
        groups.filter((pair_count > F.col("fare")) | (F.col("count") > tile_rows))
    )
    num_batches = profiles.count() // tile_rows + 1
    if large_groups.isEmpty():
        return _compare(profiles, places, num_batches)

    expanded = _expand_prefix_groups(
        profiles.join(
            large_groups.filter(pair_count > F.col("fare")), "group", "left_semi"
        )
    )
    children = materialize_to_scratch(_profiles(expanded.drop("origin"), places))
    child_costs = (
        children.groupBy("parent", "group")
        .count()
        .groupBy("parent")
        .agg(F.sum(pair_count))
        .toDF("group", "left")
    )
    costs = join_lookup(large_groups, child_costs, ["group"])
    costs = materialize_to_scratch(
        costs.withColumn(
            "pays", (F.col("fare") + F.col("left") < pair_count).eqNullSafe(True)
        )
    )
    to_split = costs.filter("pays")
    to_tile = costs.filter(~F.col("pays") & (F.col("count") > tile_rows))

    neighbors = _compare(
        profiles.join(to_split.union(to_tile), "group", "left_anti"),
        places,
        num_batches,
    )
    if not to_tile.isEmpty():
        tiles = _build_block_pairs(
            profiles.join(to_tile.select("group", "count"), "group"), tile_rows
        )
        neighbors = neighbors.union(_merge_top_matches(_compare(tiles, places), places))
    if not to_split.isEmpty():
        children = children.join(
            to_split.select(F.col("group").alias("parent")), "parent", "left_semi"
        )
        child_matches = join_lookup(
            expanded,
            _nearest(children, places, branch_cost, tile_rows),
            PROFILE,
            "inner",
        )
        neighbors = neighbors.union(
            _merge_top_matches(
                child_matches.select("origin.*", "similar_id", "similarity"), places
            )
        )
    return neighbors


def _expand_prefix_groups(profiles: DataFrame) -> DataFrame:
    """Explode each profile into its child groups, recording its old key as `origin` and old group as `parent`.

    A null tag marks the end of the shared prefix.
    """
    next_tag = F.posexplode(F.array_append("rest", F.lit(None).cast("long"))).alias(
        "place", "tag"
    )
    exploded = profiles.select("*", next_tag).withColumn(
        "shared", F.col("shared") + F.col("tag").isNotNull().cast("int")
    )
    child_cols = {
        "origin": F.struct(*PROFILE),
        "parent": F.col("group"),
        "group": F.xxhash64("group", "tag"),
        "rest": F.slice("rest", F.col("place") + 2, F.size("rest")),
    }
    return _with_profile(
        exploded.filter(F.col("shared") > 0)
        .withColumns(child_cols)
        .drop("place", "tag")
    )


def _build_block_pairs(profiles: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each group of `count` profiles into blocks, and create one group per pair of blocks."""
    num_blocks = F.ceil(2 * F.col("count") / tile_rows)
    block = F.pmod(PROFILE[0], num_blocks)
    other_block = F.col("other")
    paired = profiles.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).filter(block != other_block)
    return paired.withColumn(
        "group",
        F.xxhash64(
            "group", F.least(block, other_block), F.greatest(block, other_block)
        ),
    )


def _merge_top_matches(neighbors: DataFrame, places: int) -> DataFrame:
    """Merge each profile's match lists into its top `places`, keeping the highest similarity for duplicate ids."""
    ids, similarities = (
        F.flatten(F.collect_list(name)) for name in ("similar_id", "similarity")
    )
    matches = F.arrays_zip(
        F.transform(similarities, lambda value: -value).alias("negated"),
        ids.alias("id"),
    )
    merged = (
        neighbors.repartition(*PROFILE)
        .groupBy(*PROFILE)
        .agg(F.sort_array(matches).alias("matches"))
    )
    top_matches = merged.withColumn(
        "similar_id", F.slice(F.array_distinct("matches.id"), 1, places)
    )

    def get_max_similarity(similar_id: Column) -> Column:
        return -F.element_at(
            "matches", F.array_position("matches.id", similar_id).cast("int")
        )["negated"]

    return top_matches.select(
        *PROFILE,
        "similar_id",
        F.transform("similar_id", get_max_similarity).alias("similarity")
    )


def _compare(
    profiles: DataFrame, places: int, num_batches: int | None = None
) -> DataFrame:
    """Compare all pairs within each group and return each profile's top matches.

    The Arrow UDF receives one group per call, unless `num_batches` is set to bucket the groups into batches.
    """
    batch_id = F.pmod("group", F.lit(num_batches)) if num_batches else F.col("group")
    batched = profiles.select(
        *PROFILE, "group", "shared", "size", "rest", "ids", batch_id.alias("batch")
    )
    schema_df = batched.select(
        *PROFILE,
        F.col("ids").alias("similar_id"),
        F.array(F.lit(0.0)).alias("similarity")
    )
    return batched.groupBy("batch").applyInArrow(
        _make_batch_matcher(places), schema_df.schema.simpleString()
    )


def _make_batch_matcher(places: int) -> Callable[[pa.Table], pa.Table]:
    """Build the Arrow UDF that finds the top matches in one batch.

    As a closure it is serialized by value, so executors do not need this package installed.
    """

    def count_intersections(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
        sides = [
            (side.flatten().to_numpy(), side.value_lengths().to_numpy())
            for side in (left, right)
        ]
        vocabulary = np.unique(sides[0][0])
        counts = np.zeros((len(left), len(right)))
        for start in range(0, len(vocabulary), STEP_TAGS):
            lhs, rhs = (
                build_incidence_matrix(*side, vocabulary[start : start + STEP_TAGS])
                for side in sides
            )
            counts += lhs @ rhs.T
        return counts

    def build_incidence_matrix(
        tags: np.ndarray, lengths: np.ndarray, vocabulary: np.ndarray
    ) -> np.ndarray:
        columns = np.searchsorted(vocabulary[:-1], tags)
        in_vocabulary = vocabulary[columns] == tags
        matrix = np.zeros((len(lengths), len(vocabulary)), np.float32)
        matrix[
            np.repeat(np.arange(len(lengths)), lengths)[in_vocabulary],
            columns[in_vocabulary],
        ] = 1
        return matrix

    def find_nearest_profiles(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        group = batch["group"].to_numpy()
        suffixes = batch["rest"].combine_chunks()
        prefix_length, size = (
            batch[name].to_numpy().astype(float) for name in ("shared", "size")
        )
        nearest = np.zeros((len(batch), places), int)
        scores = np.zeros((len(batch), places))
        for start in range(0, len(batch), STEP_ROWS):
            chunk = slice(start, start + STEP_ROWS)
            candidates = slice(
                np.searchsorted(group, group[start]),
                np.searchsorted(group, group[chunk][-1], "right"),
            )
            similarity = count_intersections(suffixes[chunk], suffixes[candidates])
            similarity += prefix_length[chunk, None]
            if group[start] != group[chunk][-1]:
                similarity *= group[chunk, None] == group[candidates]
            similarity /= size[chunk, None] + size[candidates] - similarity
            rows = np.arange(len(similarity))
            for rank in range(places):
                best = similarity.argmax(axis=1)
                nearest[chunk, rank], scores[chunk, rank] = (
                    candidates.start + best,
                    similarity[rows, best],
                )
                similarity[rows, best] = 0
        return nearest, scores

    def match_batch(batch: pa.Table) -> pa.Table:
        ids = batch["ids"].combine_chunks()
        batch = batch.append_column("first", ids.values.take(ids.offsets[:-1]))
        batch = batch.sort_by([("group", "ascending"), ("first", "ascending")])
        nearest, scores = find_nearest_profiles(batch)

        ids = batch["ids"].combine_chunks()
        offsets = ids.offsets.to_numpy()
        id_ranks = pc.rank(ids.values).to_numpy()
        indices = offsets[nearest][:, :, None] + np.arange(places)
        in_bounds = indices < offsets[nearest + 1][:, :, None]
        indices, scores = (
            (values * in_bounds).reshape(len(batch), -1)
            for values in (indices, scores[:, :, None])
        )
        best = np.lexsort((id_ranks[indices], -scores))[:, :places]
        indices, scores = (
            np.take_along_axis(values, best, axis=1) for values in (indices, scores)
        )

        is_match = scores > 0
        out_offsets = pa.array(np.append(0, is_match.sum(axis=1).cumsum()), pa.int32())
        arrays = [
            pa.ListArray.from_arrays(out_offsets, values)
            for values in (ids.values.take(indices[is_match]), scores[is_match])
        ]
        return pa.table(
            [*batch.select(PROFILE).columns, *arrays],
            [*PROFILE, "similar_id", "similarity"],
        )

    return match_batch
