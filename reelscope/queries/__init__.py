"""Predefined queries over a directory of the catalog's Parquet tables.

Each query takes `(spark, data_dir)` and runs an analysis or job with its default settings.
Job output is written to a scratch directory; use `reelscope.jobs`, `reelscope.streaming` or the CLI
to set the output path.

Where a query can be expressed in plain SQL, the adjacent `<NAME>_SQL` constant holds the DuckDB
equivalent. The library never runs that SQL: it is an independent reference implementation for the tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelscope.queries import (
    associations,
    cleaning,
    crawls,
    defects,
    exports,
    learned,
    people,
    periods,
    profiles,
    rankings,
    requests,
    scores,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]
TOPICS = (
    crawls,
    profiles,
    defects,
    cleaning,
    rankings,
    periods,
    scores,
    associations,
    people,
    learned,
    updates,
    requests,
    exports,
)


def all_queries() -> dict[str, Query]:
    """Return all query functions keyed by name, in topic order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }
