"""Ordered window functions for heavily skewed keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from grandstand.functions.dates import time_bucket_index
from grandstand.scratch import materialize

TIME_SLICE = timedelta(minutes=10)


@dataclass(frozen=True)
class UnslicedWindow:
    """A standard window, partitioned by `keys` and sorted by `order`. Each key runs in one task."""

    keys: Sequence[str]
    order: Sequence[str]

    def lag(
        self, df: DataFrame, column: str, output_col: str, offset: int = 1
    ) -> DataFrame:
        """Add the previous row's `column` as `output_col`, or the next row's if `offset` is -1."""
        return df.withColumn(output_col, F.lag(column, offset).over(self._spec()))

    def lead(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the next row's `column` as `output_col`."""
        return self.lag(df, column, output_col, -1)

    def running_sum(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the cumulative sum of `column`, including the current row, as `output_col`."""
        return df.withColumn(
            output_col, F.sum(column).over(self._up_to(Window.currentRow))
        )

    def fill_forward(self, df: DataFrame, column: str) -> DataFrame:
        """Forward-fill nulls in `column` with the key's last non-null value."""
        return df.withColumn(
            column, _latest(column).over(self._up_to(Window.currentRow))
        )

    def _spec(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _up_to(self, frame_end: int) -> WindowSpec:
        return self._spec().rowsBetween(Window.unboundedPreceding, frame_end)


@dataclass(frozen=True)
class SlicedWindow(UnslicedWindow):
    """A skew-resistant window that avoids sorting all rows of a key in one task.

    Each key is split into slices that are processed independently. A second window over only one
    or two rows per slice propagates values across slice boundaries. Results match the unsliced
    window as long as `slice_number` is non-decreasing along `order`, `order` has no ties within a
    key, and keys are not null.
    """

    slice_number: Column

    @classmethod
    def by_time(
        cls, keys: Sequence[str], ts_col: str, *tiebreakers: str
    ) -> "SlicedWindow":
        return cls(keys, [ts_col, *tiebreakers], time_bucket_index(ts_col, TIME_SLICE))

    def lag(
        self, df: DataFrame, column: str, output_col: str, offset: int = 1
    ) -> DataFrame:
        slice_window = self._in_slice()._spec()
        flagged = df.withColumn("_slice", self.slice_number).withColumns(
            {
                output_col: F.lag(column, offset).over(slice_window),
                "_receives": F.lag("_slice", offset).over(slice_window).isNull(),
                "_hands_over": F.lag("_slice", -offset).over(slice_window).isNull(),
            }
        )
        boundary_rows = flagged.filter(F.col("_receives") | F.col("_hands_over"))
        boundary_lags = (
            super().lag(boundary_rows, column, output_col, offset).filter("_receives")
        )
        return (
            flagged.filter(~F.col("_receives"))
            .unionByName(boundary_lags)
            .select(*df.columns, output_col)
        )

    def running_sum(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        summed = self._in_slice().running_sum(
            self._carry(df, F.sum(column), F.sum), column, output_col
        )
        total = F.col(output_col) + F.coalesce("_carried", F.lit(0))
        return summed.withColumn(output_col, total).drop("_slice", "_carried")

    def fill_forward(self, df: DataFrame, column: str) -> DataFrame:
        sort_key = F.when(F.isnotnull(column), F.struct(*self.order))
        with_carry = self._carry(df, F.max_by(column, sort_key), _latest)
        filled = self._in_slice().fill_forward(with_carry, column)
        return filled.withColumn(column, F.coalesce(column, "_carried")).drop(
            "_slice", "_carried"
        )

    def _in_slice(self) -> UnslicedWindow:
        return UnslicedWindow([*self.keys, "_slice"], self.order)

    def _carry(
        self, df: DataFrame, slice_agg: Column, combine: Callable[[str], Column]
    ) -> DataFrame:
        """Add `_carried`, the combined `slice_agg` values of the key's preceding slices."""
        sliced = materialize(df).withColumn("_slice", self.slice_number)
        preceding_slices = UnslicedWindow(self.keys, ["_slice"])._up_to(-1)
        prefix_aggs = (
            sliced.groupBy(*self.keys, "_slice")
            .agg(slice_agg.alias("_summary"))
            .select(
                *self.keys,
                "_slice",
                combine("_summary").over(preceding_slices).alias("_carried")
            )
        )
        return sliced.join(prefix_aggs, [*self.keys, "_slice"])


def _latest(column: str) -> Column:
    return F.last(column, ignorenulls=True)


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, ts_col: str, valid_from_col: str
) -> DataFrame:
    """Join each row to its key's latest version starting at or before `ts_col`.

    Uses a union and forward fill instead of a range join, which would compare every row of a key
    with every version of that key. Rows without a matching version get nulls.
    """
    attributes = [
        name for name in versions.columns if name not in (key, valid_from_col)
    ]
    version_starts = versions.select(
        key,
        F.col(valid_from_col).alias(ts_col),
        F.lit(False).alias("_is_row"),
        F.struct(*attributes).alias("_version"),
    )
    timeline = df.withColumn("_is_row", F.lit(True)).unionByName(
        version_starts, allowMissingColumns=True
    )
    window = SlicedWindow.by_time([key], ts_col, "_is_row")
    filled = window.fill_forward(timeline, "_version")
    return filled.filter("_is_row").select(*df.columns, "_version.*")


def exact_median(df: DataFrame, key: str, column: str, output_col: str) -> DataFrame:
    """Compute the exact median of an integer column per key.

    Uses a histogram to avoid holding all values of a key in one aggregation buffer.
    """
    histogram = df.groupBy(key, column).agg(F.count("*").alias("_count"))
    window = SlicedWindow([key], [column], F.shiftright(column, 12))
    cumulative = window.running_sum(histogram, "_count", "_through")
    group_sizes = materialize(df.groupBy(key).agg(F.count("*").alias("_size")))
    preceding_count = F.col("_through") - F.col("_count")
    is_median_bin = F.col("_size").between(preceding_count * 2, F.col("_through") * 2)
    median_bins = cumulative.join(group_sizes, key).filter(is_median_bin)
    return median_bins.groupBy(key).agg(F.avg(column).alias(output_col))
