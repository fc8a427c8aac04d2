"""Check that operators that shuffle return the same rows when recomputed after executor loss."""

import pytest

from reelscope.llm import queries
from tests.helpers import assert_same_rows, collect_tuples
from tests.test_executor_loss import simulate_executor_loss

SHUFFLE_QUERIES = [
    queries.secret_findings,
    queries.token_record_round_trip,
    queries.near_duplicate_components,
    queries.packed_pieces,
    queries.nearest_neighbours,
]


@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_recomputed_stages_return_same_rows(spark, sample_dir, query):
    result = query(spark, sample_dir)
    before = collect_tuples(result)
    simulate_executor_loss(spark)
    assert_same_rows(collect_tuples(result), before)
