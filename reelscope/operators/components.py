"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
Each iteration merges every node into a neighbour, chosen using a new random ordering, which shrinks the
graph by a constant factor. The iteration count is therefore logarithmic in the number of nodes, regardless
of the graph's diameter, and each iteration processes less data than the previous one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.random import random_bits
from reelscope.operators.joins import join_lookup
from reelscope.storage.scratch import checkpoint, materialize_to_scratch


def connected_groups(df: DataFrame, members_col: str) -> DataFrame:
    """Find connected components, treating nodes in the same `members_col` array as connected.

    Returns each `node` with its component's smallest node (`group_name`) and `group_size`. Each array is
    expanded into a star, which gives the same components as generating all pairwise edges.
    """
    edges = materialize_to_scratch(
        df.select(F.array_min(members_col).alias("low"), members_col)
        .select("low", F.explode(members_col).alias("high"))
        .distinct()
    )
    nodes = (
        edges.select(F.col("high").alias("node"))
        .distinct()
        .withColumn("label", F.col("node"))
    )
    labels = component_labels(edges.filter(F.col("low") != F.col("high")))
    labelled_nodes = checkpoint(_relabel(nodes, "label", labels))
    components = labelled_nodes.groupBy("label").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    return join_lookup(labelled_nodes, components, ["label"]).drop("label")


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each `node` in the (`low`, `high`) edge list with its component's representative as `label`."""
    label_mappings = []
    while not edges.isEmpty():
        label_mappings.append(
            materialize_to_scratch(_choose_labels(edges, seed=len(label_mappings)))
        )
        edges = materialize_to_scratch(_contract_edges(edges, label_mappings[-1]))

    # Compose the mappings in reverse, starting from the smallest, so each is joined only once.
    labels = label_mappings.pop() if label_mappings else edges.toDF("node", "label")
    for mapping in reversed(label_mappings):
        labels = _relabel(mapping, "label", labels)
    return labels


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Point each node at the highest-degree node among itself and its neighbours, then follow three hops.

    Degrees are compared by floor(log2(degree)), with ties broken randomly. Preferring high-degree nodes
    makes a social graph converge in about three iterations instead of twelve.
    """
    endpoints = edges.withColumn("label", F.explode(F.array("low", "high")))
    log_degrees = endpoints.groupBy("label").agg(
        F.floor(F.log2(F.count("*"))).alias("magnitude")
    )
    candidates = join_lookup(endpoints, log_degrees, ["label"]).withColumn(
        "node", F.explode(F.array("low", "high"))
    )
    best_candidate = F.max(F.struct("magnitude", random_bits(seed, "label"), "label"))
    pointers = materialize_to_scratch(
        candidates.groupBy("node").agg(best_candidate["label"].alias("label"))
    )
    return _relabel(_relabel(pointers, "label", pointers), "label", pointers)


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    contracted = _relabel(_relabel(edges, "low", labels), "high", labels).filter(
        F.col("low") != F.col("high")
    )
    return contracted.select(
        F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")
    ).distinct()


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(F.col("node").alias(column), F.col("label").alias("_new"))
    return (
        join_lookup(df, lookup, [column])
        .withColumn(column, F.coalesce("_new", column))
        .drop("_new")
    )
