"""Approximate nearest neighbour search by cosine similarity, using one vantage-point tree per shard."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.columns import as_column
from reelscope.llm.vantage_tree import TreeSearch, build_tree
from reelscope.operators.ordering import top_n_per_group
from reelscope.storage.scratch import materialize_to_scratch

# Target number of vector components per index shard or query block: 8 MiB in double precision.
GROUP_VALUES = 2**20
MATCH_SCHEMA = "query_id long, vec_id long, score double"


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_values: int = GROUP_VALUES,
) -> DataFrame:
    """Index each valid vector with its `shard`, its position (`place`) in the shard's tree and that node's `radius`.

    The index is a plain table that can be stored and searched later. Vectors are hash-partitioned by id, so
    shards stay balanced even when many vectors are similar.

    Rows with a null id are dropped, as are vectors that are null, empty or zero, or have a null or
    non-finite component. For duplicate ids, the vector that sorts first is used. Other columns are ignored.
    """
    sharded, _ = _assign_groups(vectors, id_col, vector_col, "shard", shard_values)

    def index_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        order, radii = build_tree(_to_matrix(shard))
        return (
            shard.take(order)
            .append_column("place", [np.arange(len(order))])
            .append_column("radius", [radii])
        )

    schema = sharded.schema.toNullable().add("place", "long").add("radius", "double")
    return materialize_to_scratch(
        sharded.groupBy("shard", "dimensions").applyInArrow(index_shard, schema)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    relaxation: float = 2.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_values: int = GROUP_VALUES,
) -> DataFrame:
    """Return each query's `k` nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

    `score` is the cosine similarity in double precision. A `relaxation` of 1 gives an exact search. Larger
    values prune more and may return a neighbour up to that many times as far away as the true one. Every
    query block is searched against every shard.

    A query never matches its own id or a vector of a different dimension, and gets fewer than `k` rows if
    there are too few candidates. Ties are broken by the smaller id. Queries that `build_index` would drop
    return no rows, and an empty index produces empty output.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    blocks, n_blocks = _assign_groups(
        queries, id_col, vector_col, "block", block_values
    )
    last_shard = index.agg(F.max("shard")).first()[0] or 0

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.table(
                {
                    "query_id": np.zeros(0, int),
                    "vec_id": np.zeros(0, int),
                    "score": np.zeros(0),
                }
            )
        shard = shard.sort_by("place")
        query_ids = block["id"].to_numpy()
        tree = TreeSearch(
            _to_matrix(shard),
            shard["id"].to_numpy(),
            shard["radius"].to_numpy(),
            k,
            relaxation,
        )
        hits = np.nonzero(tree.run(_to_matrix(block), query_ids).scores > -np.inf)
        return pa.table(
            {
                "query_id": query_ids[hits[0]],
                "vec_id": tree.ids[hits],
                "score": tree.scores[hits],
            }
        )

    keys = ["shard", "block", "dimensions"]
    shards = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    shard_queries = blocks.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard)))
    )
    matches = (
        shards.groupBy(*keys)
        .cogroup(shard_queries.groupBy(*keys))
        .applyInArrow(search_shard, MATCH_SCHEMA)
    )
    ranked = top_n_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours found by the approximate search, or 1 if `exact` is empty."""
    hits = approximate.select("query_id", "vec_id", F.lit(1).alias("hit"))
    hit_rate_df = exact.join(hits, ["query_id", "vec_id"], "left").agg(
        F.avg(F.coalesce("hit", F.lit(0)))
    )
    hit_rate = hit_rate_df.first()[0]
    return 1.0 if hit_rate is None else hit_rate


def _assign_groups(
    df: DataFrame, id_col: str, vector_col: str, group_col: str, group_values: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with a hash-based group id in `group_col`, and the group count."""
    rows = df.select(
        as_column(id_col).cast("long").alias("id"),
        as_column(vector_col).alias("vector"),
    ).dropna()
    n_groups = math.ceil(
        (rows.agg(F.sum(F.size("vector"))).first()[0] or 1) / group_values
    )
    # Spark orders NaN above infinity, and a null component makes the condition null.
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid = rows.filter(is_finite & F.exists("vector", lambda value: value != 0))
    deduplicated = valid.groupBy("id").agg(F.min("vector").alias("vector"))
    group_id = F.pmod(F.xxhash64("id"), F.lit(n_groups)).cast("int")
    return (
        deduplicated.withColumns({"dimensions": F.size("vector"), group_col: group_id}),
        n_groups,
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
