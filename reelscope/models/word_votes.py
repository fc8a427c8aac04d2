"""A multiclass text classifier in which each word votes for its most strongly associated class.

A word-by-class matrix would grow with every misspelt class label. This model is a lookup table with one row
per word, so it supports any number of classes and handles rare and frequent ones alike.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators.joins import join_lookup
from reelscope.operators.ordering import top_k, top_n_per_group
from reelscope.storage import files
from reelscope.storage.frames import write_table

VOTE_SCHEMA = "word string, choice string, weight double"
SHARE_SCHEMA = "choice string, share double"
# Pseudo-count that shrinks each word's class frequencies toward the class priors.
SMOOTHING = 5


@dataclass(frozen=True)
class WordVotes:
    """A word-voting classifier saved in `folder`.

    `commonest` is the most frequent class, used for examples with no known words. It is None if untrained.
    """

    folder: str
    commonest: str | None

    @staticmethod
    def fit(train_df: DataFrame, folder: str) -> None:
        """Fit on the `words` and `label` arrays, which must have no duplicates, and save the model to `folder`.

        A vote's weight is the smoothed probability of the class given the word, minus the class prior.
        """
        labels = train_df.withColumn("choice", F.explode("label"))
        priors = labels.groupBy("choice").agg(
            F.try_divide(F.count("*"), F.lit(train_df.count())).alias("share")
        )
        priors = write_table(priors, files.join(folder, "shares"))
        word_counts = (
            train_df.select(F.explode("words").alias("word"))
            .groupBy("word")
            .agg(F.count("*").alias("n"))
        )
        pairs = labels.withColumn("word", F.explode("words"))
        pair_counts = pairs.groupBy("word", "choice").agg(F.count("*").alias("both"))

        weight = (F.col("both") - F.col("n") * F.col("share")) / (
            F.col("n") + SMOOTHING
        )
        scored = join_lookup(
            join_lookup(pair_counts, word_counts, ["word"]), priors, ["choice"]
        ).withColumn("weight", weight)
        votes = top_n_per_group(
            scored.filter(F.col("weight") > 0),
            ["word"],
            [F.desc("weight"), "choice"],
            1,
        )
        votes.select("word", "choice", "weight").write.parquet(
            files.join(folder, "votes")
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "WordVotes":
        priors = spark.read.schema(SHARE_SCHEMA).parquet(files.join(folder, "shares"))
        most_frequent = top_k(priors, [F.desc("share"), "choice"], 1).first()
        return cls(folder, most_frequent and most_frequent.choice)

    def predict(self, examples: DataFrame, key: str) -> DataFrame:
        """Replace the `words` column with a `prediction`. `key` must uniquely identify each example."""
        votes = examples.sparkSession.read.schema(VOTE_SCHEMA).parquet(
            files.join(self.folder, "votes")
        )
        matched_votes = join_lookup(
            examples.select(key, F.explode("words").alias("word")),
            votes,
            ["word"],
            "inner",
        )
        # Scale weights to integers so that totals are deterministic regardless of summation order.
        totals = matched_votes.groupBy(key, "choice").agg(
            F.sum(F.ceil(F.col("weight") * 1e6)).alias("total")
        )
        top_classes = top_n_per_group(
            totals, [key], [F.desc("total"), "choice"], 1
        ).select(key, "choice")
        classified = examples.drop("words").join(top_classes, key, "left")
        return classified.withColumn(
            "prediction", F.coalesce("choice", F.lit(self.commonest))
        ).drop("choice")
