"""Frequent itemset and association rule mining over tags.

The input is a table of *baskets*: a sorted array of distinct `tags`, weighted by the number of catalog items
(`cnt`) that have it. A catalog has far fewer distinct baskets than items. MLlib's FP-growth does not support
weights and would process every item, so itemsets are generated with joins instead.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.numbers import ratio
from reelscope.operators.joins import join_lookup
from reelscope.storage.scratch import checkpoint


def frequent_sets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return all itemsets (`tags`), of any size, with a support count (`cnt`) of at least `min_count`.

    Each iteration extends the previous itemsets with one later tag from the same basket. Only frequent
    itemsets are extended, which avoids enumerating every subset of a large basket.
    """
    prefixes = baskets.select(
        F.array().cast("array<string>").alias("tags"),
        F.col("tags").alias("rest"),
        "cnt",
    )
    itemsets_by_size = []
    while True:
        candidates = prefixes.select(
            "*", F.posexplode("rest").alias("index", "tag")
        ).select(
            F.concat("tags", F.array("tag")).alias("tags"),
            F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
            "cnt",
        )
        itemsets_by_size.append(
            checkpoint(
                _sum_counts(candidates, "tags").filter(F.col("cnt") >= min_count)
            )
        )
        if itemsets_by_size[-1].isEmpty():
            return reduce(DataFrame.union, itemsets_by_size)
        extendable = join_lookup(
            candidates.filter(F.size("rest") > 0),
            itemsets_by_size[-1].select("tags"),
            ["tags"],
            "left_semi",
        )
        prefixes = checkpoint(_sum_counts(extendable, "tags", "rest"))


def association_rules(
    baskets: DataFrame, min_count: int, min_support: float, min_confidence: float
) -> DataFrame:
    """Generate association rules from `antecedent` (a sorted tag array) to `consequent` (a single tag).

    `cnt` is the number of items with all of a rule's tags, and must satisfy both `min_count` and `min_support`.
    """
    baskets = checkpoint(baskets)
    total = baskets.agg(F.sum("cnt")).first()[0] or 0
    itemsets = frequent_sets(
        baskets, max(min_count, math.ceil(Fraction(str(min_support)) * total))
    )

    tag_counts = itemsets.filter(F.size("tags") == 1).select(F.get("tags", 0), "cnt")
    rules = (
        itemsets.filter(F.size("tags") > 1)
        .withColumn("consequent", F.explode("tags"))
        .select(
            F.array_remove("tags", F.col("consequent")).alias("antecedent"),
            "consequent",
            "cnt",
        )
    )
    rules = join_lookup(
        rules, itemsets.toDF("antecedent", "antecedent_cnt"), ["antecedent"]
    )
    rules = join_lookup(
        rules, tag_counts.toDF("consequent", "consequent_cnt"), ["consequent"]
    )
    confidence = ratio("cnt", "antecedent_cnt")
    return rules.filter(confidence >= min_confidence).select(
        "antecedent",
        "consequent",
        "cnt",
        confidence.alias("confidence"),
        ratio(confidence * total, "consequent_cnt").alias("lift"),
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("cnt").alias("cnt"))
