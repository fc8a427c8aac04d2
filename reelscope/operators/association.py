"""Measures of association between tags: contingency tables, lift and chi-square.

Inputs must have one row per item, so that row counts equal distinct item counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.exact import exact_product, ratio_sort_key, round_ratio
from reelscope.functions.numbers import ratio
from reelscope.functions.tags import TagField
from reelscope.operators.joins import join_lookup, attach_global_stats
from reelscope.operators.tags import explode_pairs


def marginal_totals(
    cells: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Sum `cnt` grouped by `keys`, or over all cells if `keys` is empty."""
    return cells.groupBy(*keys).agg(F.sum("cnt").alias(output_col))


@dataclass(frozen=True)
class Crosstab:
    """A contingency table of two tag fields, computed separately for each group of the `by` columns.

    Totals are sums of cell counts. An item with two left tags and three right tags adds six to the grand total.
    """

    left: TagField
    right: TagField
    by: tuple[str, ...] = ()

    @property
    def keys(self) -> list[str]:
        return [*self.by, self.left.name, self.right.name]

    @property
    def left_total(self) -> str:
        return f"{self.left.name}_cnt"

    @property
    def right_total(self) -> str:
        return f"{self.right.name}_cnt"

    def counts(self, df: DataFrame) -> DataFrame:
        """Return the non-empty cells with their item count as `cnt`."""
        return (
            explode_pairs(df, self.left, self.right)
            .groupBy(*self.keys)
            .agg(F.count("*").alias("cnt"))
        )

    def with_totals(self, cells: DataFrame, min_pair: int | None = None) -> DataFrame:
        """Add each cell's row total, column total and grand total (`total_cnt`).

        Cells with a count below `min_pair` contribute to the totals but are excluded from the result.

        Totals are pre-aggregated to avoid skew: a window would send all cells of a frequent tag to one
        task. All branches reuse the same shuffle of cells, so the input is scanned once.
        """
        row_keys = [*self.by, self.left.name]
        column_keys = [*self.by, self.right.name]
        if min_pair is None:
            table = join_lookup(
                cells, marginal_totals(cells, row_keys, self.left_total), row_keys
            )
        else:
            table = self._large_cells_with_row_totals(cells, min_pair)
        column_totals = marginal_totals(cells, column_keys, "cnt")
        table = join_lookup(
            table, column_totals.withColumnRenamed("cnt", self.right_total), column_keys
        )
        grand_totals = marginal_totals(column_totals, self.by, "total_cnt")
        return (
            join_lookup(table, grand_totals, self.by)
            if self.by
            else attach_global_stats(table, grand_totals)
        )

    def is_supported(self, min_left: int, min_right: int, min_pair: int) -> Column:
        """Check whether a cell's count and marginal totals meet the minimum support thresholds (inclusive)."""
        return (
            (F.col(self.left_total) >= min_left)
            & (F.col(self.right_total) >= min_right)
            & (F.col("cnt") >= min_pair)
        )

    def lift_columns(self, rounded: bool = False) -> dict[str, Column]:
        """Return columns for the right tag's share given the left tag, its global share, and their ratio (lift).

        If `rounded`, the exact fractions are rounded to four decimal places for shares and two for lift.
        """
        fractions = {
            f"{self.left.name}_share": ("cnt", self.left_total, 4),
            "global_share": (self.right_total, "total_cnt", 4),
            "lift": (*self._lift_fraction(), 2),
        }
        return {
            name: (
                round_ratio(numerator, denominator, places)
                if rounded
                else ratio(numerator, denominator)
            )
            for name, (numerator, denominator, places) in fractions.items()
        }

    def lift_sort_key(self) -> Column:
        """Return a sort key for unrounded lift that prevents floating-point error from breaking ties."""
        return ratio_sort_key(*self._lift_fraction())

    def expected_count(self) -> Column:
        """Return a cell's expected count if the two fields were independent."""
        return (
            F.col(self.left_total).cast("double")
            * F.col(self.right_total)
            / F.col("total_cnt")
        )

    def adjusted_residual(self) -> Column:
        """Return a cell's observed minus expected count, in standard errors (Haberman, 1973)."""
        left_share = ratio(self.left_total, "total_cnt")
        right_share = ratio(self.right_total, "total_cnt")
        expected = self.expected_count()
        return ratio(
            F.col("cnt") - expected,
            F.sqrt(expected * (1 - left_share) * (1 - right_share)),
        )

    def independence(self, cells: DataFrame) -> DataFrame:
        """Compute Pearson's chi-square and Cramér's V per table; both are null if it has one row or column.

        Empty cells are never materialized. Each contributes its expected count to the statistic, so a row's
        empty cells are summed using the totals of the columns absent from that row.
        """
        left_count = f"{self.left.name}_count"
        right_count = f"{self.right.name}_count"
        expected = self.expected_count()
        nonempty_term = F.sum((F.col("cnt") - expected) ** 2 / expected)
        empty_term = ratio(self.left_total, "total_cnt") * (
            F.col("total_cnt") - F.sum(self.right_total)
        )
        row_stats = (
            self.with_totals(cells)
            .groupBy(*self.by, self.left.name, self.left_total, "total_cnt")
            .agg(
                (nonempty_term + empty_term).alias("chi_square"),
                F.sum(ratio("cnt", self.right_total)).alias("column_shares"),
            )
        )
        table_stats = row_stats.groupBy(*self.by, "total_cnt").agg(
            F.count("*").alias(left_count),
            # Shares sum to one within each column, so their total is the number of columns.
            F.round(F.sum("column_shares")).cast("bigint").alias(right_count),
            F.sum("chi_square").alias("chi_square"),
        )
        min_dof = F.least(left_count, right_count) - 1
        chi_square = F.when(min_dof > 0, F.col("chi_square"))
        cramers_v = F.sqrt(ratio(chi_square, exact_product("total_cnt", min_dof)))
        return table_stats.select(
            *self.by,
            left_count,
            right_count,
            "total_cnt",
            chi_square.alias("chi_square"),
            cramers_v.alias("cramers_v"),
        )

    def _large_cells_with_row_totals(
        self, cells: DataFrame, min_pair: int
    ) -> DataFrame:
        """Compute row totals and filter cells by `min_pair` in a single pass.

        Each row's cells below the threshold are merged into one null-tag cell to keep window partitions small.
        """
        tag = F.col(self.right.name)
        tag_if_frequent = F.when(F.col("cnt") >= min_pair, tag)
        merged = marginal_totals(
            cells.withColumn(self.right.name, tag_if_frequent), self.keys, "cnt"
        )
        row_window = Window.partitionBy(*self.by, self.left.name)
        return merged.withColumn(self.left_total, F.sum("cnt").over(row_window)).filter(
            tag.isNotNull()
        )

    def _lift_fraction(self) -> tuple[Column, Column]:
        return exact_product("cnt", "total_cnt"), exact_product(
            self.left_total, self.right_total
        )
