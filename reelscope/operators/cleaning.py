"""Drop or impute missing values, and run data quality checks on the remaining rows."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.missing import nan_to_null
from reelscope.functions.numbers import truncate
from reelscope.operators.column_types import cast_columns
from reelscope.operators.distribution import approx_quantile, exact_quantile


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ValueError listing any required columns that are missing from `df`."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"The input lacks the column(s) {', '.join(missing)}; it has {', '.join(df.columns)}"
        )


def exclude_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Drop rows where `column` is null or equals one of the placeholder `values`."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def drop_and_fill(
    df: DataFrame,
    required_cols: Sequence[str],
    fill_values: Mapping[str, object],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Drop rows with null or NaN in a required column, fill other nulls with constants, then cast.

    Casting runs last, so a required value that is present but unparseable becomes null and its row is kept.
    """
    complete_df = df.dropna(subset=list(required_cols))
    return cast_columns(
        complete_df.fillna(dict(fill_values)) if fill_values else complete_df,
        column_types,
    )


def truncated_median(
    df: DataFrame, column: str, relative_error: float = 0
) -> float | None:
    """Return the lower median truncated to its integer part, or None if all values are null or NaN.

    The result is exact unless `relative_error` is nonzero. Approximation only pays off for continuous values.
    """
    values = df.select(
        truncate(nan_to_null(df.schema[column]).cast("double")).alias("value")
    )
    if relative_error:
        return values.agg(approx_quantile("value", 0.5, relative_error)).first()[0]
    return exact_quantile(values, "value", 0.5)


def impute(df: DataFrame, column: str, value: float | None) -> DataFrame:
    """Replace null and NaN with `value`, and flag those rows in a new `<column>_imputed` column."""
    observed = nan_to_null(df.schema[column])
    return df.withColumns(
        {
            column: F.coalesce(observed, F.lit(value)),
            f"{column}_imputed": observed.isNull(),
        }
    )


def impute_median(df: DataFrame, column: str, relative_error: float = 0) -> DataFrame:
    """Impute missing values with the column's `truncated_median`."""
    return impute(df, column, truncated_median(df, column, relative_error))


def find_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per input row and violated `rule`. A true condition is a violation; a null one is not."""
    violations = F.array(
        *[F.when(condition, name) for name, condition in rules.items()]
    )
    has_violation = F.greatest(F.lit(False), *rules.values())
    return (
        df.filter(has_violation)
        .withColumn("rule", F.explode(violations))
        .filter(F.col("rule").isNotNull())
    )
