"""Missing-value helpers. Profiling treats blank strings as missing but not NaN; cleaning does the reverse."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from reelscope.functions.columns import as_column


def is_missing(field: StructField, trim: bool = True) -> Column:
    """Return true for nulls, empty strings and, with `trim`, space-only strings. Never returns null."""
    value = as_column(field.name)
    if not isinstance(field.dataType, StringType):
        return value.isNull()
    return value.isNull() | ((F.trim(value) if trim else value) == "")


def nan_to_null(field: StructField) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    value = as_column(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return F.when(~F.isnan(value), value)
    return value
