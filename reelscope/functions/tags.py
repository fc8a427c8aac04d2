"""Helpers for multi-valued columns stored as delimited strings, such as `Drama / Crime`."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelscope.functions.columns import ColumnOrName
from reelscope.functions.text import UNICODE_SPACE, trim_token


@dataclass(frozen=True)
class TagField:
    """Parsing options for a delimited column.

    Attributes:
        column: The source column that holds the list, such as `genres`.
        name: The output name for a single tag, such as `genre`.
        exclude: Placeholders and invalid values to drop. Empty tokens are always dropped.
        sep: The literal delimiter between tokens.
        unicode_trim: Trim all Unicode whitespace from tokens, not only ASCII spaces.
    """

    column: str
    name: str
    exclude: tuple[str, ...] = ()
    sep: str = "/"
    unicode_trim: bool = False

    @property
    def non_tags(self) -> list[str]:
        return ["", *self.exclude]


def split_tokens(text: ColumnOrName, sep: str = "/") -> Column:
    """Split on a literal delimiter without trimming tokens or dropping empty ones."""
    return F.split(text, re.escape(sep))


def distinct_tags(field: TagField) -> Column:
    """Return a row's trimmed, deduplicated tags in order of first occurrence; null if the input is null."""
    return F.array_except(
        split_tokens(_trim_tokens(field), field.sep), F.lit(field.non_tags)
    )


def first_tag(field: TagField) -> Column:
    """Return a row's first tag, or null if it has none."""
    return F.get(distinct_tags(field), 0)


def prefixed_tags(field: TagField) -> Column:
    """Return a row's tags in the form `genre:Drama`, so that several fields can share an array. Never null."""
    prefixed = F.transform(
        distinct_tags(field), lambda tag: F.concat(F.lit(f"{field.name}:"), tag)
    )
    return F.coalesce(prefixed, F.array())


def _trim_tokens(field: TagField) -> Column:
    """Trim every token in the delimited string. Unlike a higher-order function, this supports codegen."""
    text, space_pattern = F.col(field.column), " "
    # Most values have no padding around delimiters, and checking for it is much cheaper than replacing it.
    is_padded = text.contains(f" {field.sep}") | text.contains(f"{field.sep} ")
    if field.unicode_trim:
        space_pattern = UNICODE_SPACE
        is_padded |= text.rlike(f"[{space_pattern}&&[^ ]]")
    padded_sep = f"{space_pattern}*({re.escape(field.sep)}){space_pattern}*"
    stripped = F.regexp_replace(trim_token(text, field.unicode_trim), padded_sep, "$1")
    return F.when(is_padded, stripped).otherwise(F.trim(text))
