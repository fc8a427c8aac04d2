"""Check that recomputing a result after executor loss returns the same rows."""

import pytest

from reelscope.queries import all_queries
from tests.helpers import assert_same_rows, collect_tuples

QUERIES = all_queries()


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks to simulate losing the only executor."""
    jsc = spark.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        spark.conf.get("spark.executor.id")
    )
    for rdd in list(jsc.getPersistentRDDs().values()):
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "name",
    [
        "visit_counter_values",
        "weighted_director_ranking",
        "sample_by_decade",
        "codirector_groups",
    ],
)
def test_recomputed_stages_return_same_rows(spark, odd_dir, name):
    result = QUERIES[name](spark, odd_dir)
    expected = collect_tuples(result)
    simulate_executor_loss(spark)
    assert_same_rows(collect_tuples(result), expected)
