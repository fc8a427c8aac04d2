"""Cluster established directors by their genre distribution.

A director's genre profile holds, for each genre, the fraction of their movies tagged with it.
"""

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelscope.functions.numbers import ratio
from reelscope.functions.tags import distinct_tags
from reelscope.operators.joins import join_lookup
from reelscope.operators.ordering import top_k, top_n_per_group
from reelscope.operators.tags import explode_distinct_tags
from reelscope.plans.vocabulary import DIRECTORS, GENRES
from reelscope.storage.scratch import checkpoint, materialize_to_scratch

# MLlib's k-means needs fixed-length vectors, so initialization uses feature hashing on the genres.
HASHED_AXES = 2**12
# Iterate on the unhashed genres until at most this fraction of directors is closer to another centroid.
MAX_MISASSIGNED_FRACTION = 0.02


class DirectorClusters(NamedTuple):
    """Clustering result: `members` has one row per director, `centres` one row per cluster and genre."""

    members: DataFrame
    centres: DataFrame


def cluster_directors(
    movies: DataFrame, k: int = 8, min_movies: int = 5, seed: int = 0
) -> DirectorClusters:
    """Run k-means on directors with at least `min_movies` genre-tagged movies.

    Returns `k` clusters unless fewer than `k` directors qualify.
    """
    profiles = checkpoint(genre_profiles(movies, min_movies))
    assignments = checkpoint(_initialize_clusters(profiles, k, seed))
    while True:
        assigned_profiles = join_lookup(profiles, assignments, ["director"])
        centroids = materialize_to_scratch(
            _compute_centroids(assigned_profiles, assignments)
        )
        members = materialize_to_scratch(
            _compute_distances(assigned_profiles, centroids, k)
        )
        num_directors, num_misassigned, assigned_ids, nearest_ids = members.agg(
            F.count("*"),
            F.count_if(F.col("nearest") != F.col("cluster_id")),
            F.collect_set("cluster_id"),
            F.collect_set("nearest"),
        ).first()
        if num_misassigned <= MAX_MISASSIGNED_FRACTION * num_directors and len(
            assigned_ids
        ) == min(k, num_directors):
            return DirectorClusters(members.drop("nearest"), centroids)
        assignments = _reassign(members, empty=sorted(set(range(k)) - set(nearest_ids)))


def genre_profiles(movies: DataFrame, min_movies: int) -> DataFrame:
    """Return profiles in long format (`director`, `movie_count`, `genre`, `share`), omitting zero shares."""
    director_genres = explode_distinct_tags(movies, DIRECTORS).select(
        "director", F.posexplode(distinct_tags(GENRES)).alias("index", "genre")
    )
    # Each movie has exactly one genre at index 0, so counting those rows gives the movie count.
    genre_counts = checkpoint(
        director_genres.groupBy("director", "genre").agg(
            F.count("*").alias("listed"),
            F.count_if(F.col("index") == 0).alias("listed_first"),
        )
    )
    totals = genre_counts.groupBy("director").agg(
        F.sum("listed_first").alias("movie_count")
    )
    eligible = join_lookup(
        genre_counts,
        totals.filter(F.col("movie_count") >= min_movies),
        ["director"],
        "inner",
    )
    return eligible.select(
        "director",
        "movie_count",
        "genre",
        ratio("listed", "movie_count").alias("share"),
    )


def describe_clusters(centroids: DataFrame) -> DataFrame:
    """Return one row per cluster with its size and full mean profile, listing genres by descending share."""
    genre_labels = F.transform(
        F.sort_array(F.collect_list(F.struct("mean_share", "genre")), asc=False),
        lambda entry: F.format_string("%s %.2g", entry.genre, entry.mean_share),
    )
    summary = centroids.groupBy("cluster_id", "size").agg(
        F.array_join(genre_labels, ", ").alias("mean_profile")
    )
    return summary.orderBy("cluster_id")


def _compute_centroids(
    assigned_profiles: DataFrame, assignments: DataFrame
) -> DataFrame:
    cluster_sizes = assignments.groupBy("cluster_id").agg(F.count("*").alias("size"))
    share_sums = assigned_profiles.groupBy("cluster_id", "genre").agg(
        F.sum("share").alias("share")
    )
    return join_lookup(share_sums, cluster_sizes, ["cluster_id"]).select(
        "cluster_id", "size", "genre", ratio("share", "size").alias("mean_share")
    )


def _compute_distances(
    assigned_profiles: DataFrame, centroids: DataFrame, k: int
) -> DataFrame:
    """Compute each director's `distance` to their assigned centroid and the ID of the `nearest` cluster.

    Profiles are sparse, so squared distance is the centroid's squared norm plus a term per genre in the profile.
    """
    sq_norms = dict(
        centroids.groupBy("cluster_id").agg(F.sum(F.col("mean_share") ** 2)).collect()
    )
    genre_means = (
        centroids.groupBy("genre")
        .pivot("cluster_id", list(range(k)))
        .sum("mean_share")
        .fillna(0.0)
    )
    share = F.col("share")
    sq_dists = [
        sq_norms.get(i, math.inf) + F.sum(share * (share - 2 * F.col(str(i))))
        for i in range(k)
    ]
    by_director = join_lookup(assigned_profiles, genre_means, ["genre"]).groupBy(
        "director", "movie_count", "cluster_id"
    )

    current_sq_dist = F.get("squares", "cluster_id")
    min_sq_dist = F.array_min("squares")
    closer_id = F.when(
        min_sq_dist < current_sq_dist - 1e-12,
        F.array_position("squares", min_sq_dist).cast("int") - 1,
    )
    return (
        by_director.agg(F.array(*sq_dists).alias("squares"))
        .withColumns(
            {
                "distance": F.sqrt(F.greatest(current_sq_dist, F.lit(0.0))),
                "nearest": F.coalesce(closer_id, "cluster_id"),
            }
        )
        .drop("squares")
    )


def _reassign(members: DataFrame, empty: list[int]) -> DataFrame:
    """Assign directors to their nearest cluster and reseed `empty` clusters with the most distant directors."""
    cluster_id = F.col("nearest")
    if empty:
        order_by = [F.desc("distance"), "director"]
        candidates = top_n_per_group(members, ["nearest"], order_by, len(empty) + 1)
        # Exclude each cluster's last-ranked candidate so that reseeding cannot empty another cluster.
        max_ranks = candidates.groupBy("nearest").agg(F.max("rank").alias("rank"))
        outliers = top_k(
            candidates.join(max_ranks, ["nearest", "rank"], "left_anti"),
            order_by,
            len(empty),
        ).collect()
        for outlier, empty_id in zip(outliers, empty, strict=False):
            cluster_id = F.when(
                F.col("director") == outlier.director, empty_id
            ).otherwise(cluster_id)
    return members.select("director", cluster_id.alias("cluster_id"))


def _initialize_clusters(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    """Compute initial assignments with MLlib's k-means on hashed profiles.

    MLlib fails if it samples too few distinct centroids, so profiles are deduplicated and weighted by count.
    """
    buckets = profiles.groupBy(
        "director", F.pmod(F.hash("genre"), F.lit(HASHED_AXES)).alias("axis")
    )
    entries = F.sort_array(F.collect_list(F.struct("axis", "share")))
    # Parsing JSON is the only way to build a sparse vector in Spark without a Python UDF.
    fields = {
        "type": F.lit(0),
        "size": F.lit(HASHED_AXES),
        "indices": entries["axis"],
        "values": entries["share"],
    }
    as_json = F.to_json(
        F.struct(
            F.struct(*[value.alias(name) for name, value in fields.items()]).alias(
                "features"
            )
        )
    )
    vector = F.from_json("json", StructType().add("features", VectorUDT()))["features"]
    hashed = checkpoint(
        buckets.agg(F.sum("share").alias("share"))
        .groupBy("director")
        .agg(as_json.alias("json"))
    )

    distinct_profiles = checkpoint(
        hashed.groupBy("json").count().orderBy("json").withColumn("features", vector)
    )
    if (k := min(k, distinct_profiles.count())) < 2:
        return hashed.select("director", F.lit(0).alias("cluster_id"))
    k_means = KMeans(
        k=k, seed=seed, initMode="random", weightCol="count", maxIter=15, tol=0.005
    )
    clustered = k_means.fit(distinct_profiles).transform(
        hashed.withColumn("features", vector)
    )
    return clustered.select("director", F.col("prediction").alias("cluster_id"))
