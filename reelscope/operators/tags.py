"""Explode delimited columns into bridge table rows, one per tag. None of these operators shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.tags import TagField, distinct_tags, split_tokens
from reelscope.functions.text import trim_token
from reelscope.operators.cleaning import exclude_values


def explode_raw(df: DataFrame, field: TagField) -> DataFrame:
    """Return one row per raw token, including untrimmed, empty, invalid and duplicate tokens."""
    return df.withColumn(field.name, F.explode(split_tokens(field.column, field.sep)))


def explode_tags(
    df: DataFrame, field: TagField, position_col: str | None = None
) -> DataFrame:
    """Return one row per tag occurrence, so a tag listed twice produces two rows.

    `position_col` optionally names a column for the tag's 1-based position in the original list.
    """
    tokens = df.select(
        "*",
        F.posexplode(split_tokens(field.column, field.sep)).alias("_index", field.name),
    )
    trimmed = tokens.withColumn(field.name, trim_token(field.name, field.unicode_trim))
    if position_col:
        trimmed = trimmed.withColumn(position_col, F.col("_index") + 1)
    return exclude_values(trimmed, field.name, field.non_tags).drop("_index")


def explode_distinct_tags(
    df: DataFrame, field: TagField, with_all: bool = False
) -> DataFrame:
    """Return one row per distinct tag of each input row.

    `with_all` adds one row with a null tag for every input row, even those without tags. Grouping by the
    tag then also yields a grand total that counts each input row once.
    """
    return df.withColumn(field.name, F.explode(_tag_array(field, with_all)))


def explode_pairs(
    df: DataFrame, left: TagField, right: TagField, with_all: bool = False
) -> DataFrame:
    """Explode each row into the Cartesian product of the distinct tags of two fields."""
    left_exploded = explode_distinct_tags(
        df.withColumn("_right_tags", _tag_array(right, with_all)), left, with_all
    )
    # Exploding a bare column makes Spark add a filter that would split the text a second time.
    return left_exploded.withColumn(
        right.name, F.explode(F.concat("_right_tags"))
    ).drop("_right_tags")


def explode_fields(df: DataFrame, fields: Sequence[TagField]) -> DataFrame:
    """Explode several fields like `explode_tags`, in one pass, into the columns `field`, `position` and `tag`."""

    def dispatch_by_field(build_expr: Callable[[TagField], Column]) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("field") == field.name, build_expr(field))
                for field in fields
            ]
        )

    field_structs = [
        F.struct(F.lit(field.name).alias("field"), F.col(field.column).alias("_list"))
        for field in fields
    ]
    tokens = dispatch_by_field(lambda field: split_tokens("_list", field.sep))
    return (
        df.select("*", F.inline(F.array(*field_structs)))
        .select(*df.columns, "field", F.posexplode(tokens).alias("position", "tag"))
        .withColumn("position", F.col("position") + 1)
        .withColumn(
            "tag",
            dispatch_by_field(lambda field: trim_token("tag", field.unicode_trim)),
        )
        .filter(dispatch_by_field(lambda field: ~F.col("tag").isin(field.non_tags)))
    )


def _tag_array(field: TagField, with_all: bool) -> Column:
    tags = distinct_tags(field)
    return (
        F.concat(F.array(F.lit(None)), F.coalesce(tags, F.array()))
        if with_all
        else tags
    )
