"""Scores weighted by vote count."""

from pyspark.sql import Column

from reelscope.functions.columns import ColumnOrName, as_column
from reelscope.functions.numbers import ratio


def bayesian_average(
    score: ColumnOrName,
    votes: ColumnOrName,
    prior_votes: ColumnOrName,
    prior_mean: ColumnOrName,
) -> Column:
    """Compute the Bayesian average: the score after adding `prior_votes` votes with a value of `prior_mean`."""
    total_votes = as_column(votes).cast("double") + as_column(prior_votes)
    return ratio(votes, total_votes) * as_column(score) + ratio(
        prior_votes, total_votes
    ) * as_column(prior_mean)
