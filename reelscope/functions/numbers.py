"""Numeric parsing and bucketing helpers."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelscope.functions.columns import ColumnOrName, as_column

# ASCII digits with an optional sign, fractional part and surrounding spaces.
PLAIN_DECIMAL = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
INTEGER_TYPES = ("tinyint", "smallint", "int", "integer", "bigint", "long")


def parse_number(text: ColumnOrName, data_type: str) -> Column:
    """Parse a plain decimal string as `data_type`; null for any other format and on overflow.

    A direct cast would accept `NaN`, `1e3` and `7d` but reject `1994.0` as an integer. For integer types the
    fractional part is stripped from the string, because casting via double would lose precision on 64-bit ids.
    """
    text = as_column(text)
    digits = F.substring_index(text, ".", 1) if data_type in INTEGER_TYPES else text
    return F.when(text.rlike(PLAIN_DECIMAL), digits.try_cast(data_type))


def truncate(value: ColumnOrName) -> Column:
    """Truncate a double toward zero. NaN and infinities are unchanged."""
    value = as_column(value)
    return F.nanvl(value - value % 1, value)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null instead of failing on a zero denominator."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def bucket(value: ColumnOrName, width: float = 10) -> Column:
    """Round down to a multiple of `width`: by default, 1994 maps to 1990 and -1 to -10."""
    return F.floor(as_column(value) / width) * width


def number_array(values: Sequence[float], data_type: str) -> Column:
    """Build a constant array that is sent to the JVM in one call; `lit` makes several calls per element."""
    return F.from_json(
        F.lit(json.dumps(np.asarray(values).tolist())), f"array<{data_type}>"
    )
