"""Helpers for referencing columns whose names come from data, such as a CSV header."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a name literally so that a dot does not select a nested field."""
    if isinstance(column, Column):
        return column
    escaped = column.replace("`", "``")
    return F.col(f"`{escaped}`")


def join_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, preserving order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
