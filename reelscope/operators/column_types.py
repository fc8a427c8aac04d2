"""Type inference for string columns, and casts that tolerate invalid values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelscope.functions.columns import as_column
from reelscope.functions.numbers import PLAIN_DECIMAL, INTEGER_TYPES, parse_number
from reelscope.operators.profiling import profile_columns

NUMBER_TYPES = (*INTEGER_TYPES, "float", "double")
# Categories of string values. Each requires a type at least as wide as the previous one.
INT, BIGINT, HUGE_WHOLE, DECIMAL, TEXT, BLANK = range(6)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given SQL types.

    Integer casts truncate. Values that overflow and strings that are not plain decimals become null.
    """

    def cast_column(name: str, data_type: str) -> Column:
        if (
            isinstance(df.schema[name].dataType, StringType)
            and data_type in NUMBER_TYPES
        ):
            return parse_number(name, data_type)
        return as_column(name).try_cast(data_type)

    return df.withColumns(
        {name: cast_column(name, data_type) for name, data_type in types.items()}
    )


def apply_schema(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Cast string columns to the types in `schema`, or to inferred types if no schema is given."""
    if schema is None:
        types = dict(
            infer_column_types(df).select("column_name", "data_type").collect()
        )
    else:
        types = {field.name: field.dataType.simpleString() for field in schema}
    return cast_columns(df, types)


def infer_column_types(df: DataFrame, line_no_col: str | None = None) -> DataFrame:
    """Return each string column's position, narrowest compatible type and value counts by category.

    The null, integer, decimal and text counts show how many invalid values prevent a column from being
    numeric, and `numeric_type` is the type inferred without them. `blank_count` is the subset of
    `text_count` that contains only spaces. If `line_no_col` is given, `first_text_line` is the line
    number of the first invalid value.
    """
    columns = [name for name in df.columns if name != line_no_col]

    def build_metrics(field: StructField) -> dict[str, Column]:
        category = as_column(field.name)
        metrics = {
            "position": F.lit(columns.index(field.name) + 1),
            "data_type": _number_type(F.max(category)).otherwise("string"),
            "numeric_type": _number_type(F.max(F.when(category < TEXT, category))),
            "null_count": F.count_if(category.isNull()),
            "whole_count": F.count_if(category <= HUGE_WHOLE),
            "decimal_count": F.count_if(category == DECIMAL),
            "text_count": F.count_if(category >= TEXT),
            "blank_count": F.count_if(category == BLANK),
        }
        return metrics | (
            {"first_text_line": F.min(F.when(category >= TEXT, F.col(line_no_col)))}
            if line_no_col
            else {}
        )

    return profile_columns(
        df.withColumns({name: _classify_value(as_column(name)) for name in columns}),
        build_metrics,
        columns,
    )


def _number_type(max_category: Column) -> Column:
    return (
        F.when(max_category == INT, "int")
        .when(max_category == BIGINT, "bigint")
        .when(max_category < TEXT, "double")
    )


def _classify_value(text: Column) -> Column:
    return (
        F.when(text.isNull(), None)
        .when(
            ~text.rlike(PLAIN_DECIMAL),
            F.when(F.trim(text) == "", BLANK).otherwise(TEXT),
        )
        .when(text.contains("."), DECIMAL)
        .when(text.try_cast("bigint").between(-(2**31), 2**31 - 1), INT)
        .when(text.try_cast("bigint").isNotNull(), BIGINT)
        .otherwise(HUGE_WHOLE)
    )
