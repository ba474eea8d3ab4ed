"""Skew-safe window functions over each key's ordered rows; no hot key is sorted in one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flowgauge.functions.times import ISO_MICROSECONDS
from flowgauge.functions.values import indicator
from flowgauge.scale.hot_keys import (
    SAMPLE_SEED,
    find_hot_keys,
    null_safe_isin,
    salt_bucket_count,
)
from flowgauge.sources.files import materialize

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"
_SAMPLES_PER_SLICE = 8
_BOUNDARY_JSON_OPTIONS = {"timestampFormat": ISO_MICROSECONDS, "timeZone": "UTC"}


@dataclass(frozen=True)
class KeyedSequences:
    """Ordered rows per non-null key, split into regular and hot keys to handle data skew.

    Regular keys (`whole`) are shuffled once by key, and every operation reuses that partitioning.
    Hot keys (`sliced`) are range-partitioned into slices of roughly equal size. An operation runs
    within each slice, and its result is combined with one carry value from the preceding slices.
    Broadcast tables have one row per hot key or per slice, both bounded by `salt_bucket_count`.

    Hot-key rows are materialized once to avoid rescanning the input. They are also deduplicated,
    because no range boundary can separate identical rows. Use this class only for computations
    that are unaffected by duplicate rows.
    """

    key: str
    order: Sequence[str]
    is_hot: Column
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[str]) -> Self:
        """Build sequences from `df`, partitioned by `key` and sorted by `order`, nulls first."""
        df = df.where(F.col(key).isNotNull())
        hot_keys = find_hot_keys(df, F.col(key))
        is_hot = null_safe_isin(F.col(key), hot_keys)
        if not hot_keys:
            return cls(key, order, is_hot, df, None)
        hot_df = materialize(df.where(is_hot).distinct(), "hot-rows")
        sort_key = F.struct(key, *order)
        sliced_df = _with_slice_number(
            hot_df, sort_key, _sample_range_boundaries(hot_df, sort_key)
        )
        return cls(key, order, is_hot, df.where(~is_hot), sliced_df)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added by earlier operations."""
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(_SLICE_COLUMN))

    def aggregate(
        self, group_cols: Sequence[str | Column], *aggregates: Column
    ) -> DataFrame:
        """Aggregate by key and `group_cols`. Regular keys need no additional shuffle."""

        def aggregate_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(self.key, *group_cols).agg(*aggregates)

        return self._step(aggregate_by_key(self.whole), aggregate_by_key).rows()

    def concatenate(
        self, name: str, text: Column, separator: str, **sum_cols: Column
    ) -> DataFrame:
        """Concatenate each key's non-null `text` values in order, and sum its `sum_cols`.

        Hot keys are concatenated per slice first, so a single task only merges partial results.
        """

        def concat_groups(
            df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
        ) -> DataFrame:
            entry = F.when(F.col(name).isNotNull(), F.struct(*order, name))
            sorted_texts = F.sort_array(F.collect_list(entry))[name]
            concatenated = F.when(
                F.size(sorted_texts) > 0, F.array_join(sorted_texts, separator)
            )
            sums = (F.sum(column).alias(column) for column in sum_cols)
            return df.groupBy(*group_cols).agg(concatenated.alias(name), *sums)

        def transform_slices(df: DataFrame) -> DataFrame:
            partial_df = concat_groups(
                df.withColumns(input_cols), [self.key, _SLICE_COLUMN], self.order
            )
            return concat_groups(partial_df, [self.key], [_SLICE_COLUMN])

        input_cols = {name: text, **sum_cols}
        regular_df = concat_groups(
            self.whole.withColumns(input_cols), [self.key], self.order
        )
        return self._step(regular_df, transform_slices).rows()

    def where(self, condition: Column) -> Self:
        """Filter rows by `condition` for all subsequent operations."""
        return self._step(self.whole.where(condition), lambda df: df.where(condition))

    def join(self, lookup_df: DataFrame) -> Self:
        """Inner join a lookup table that has one row per key, dropping unmatched keys."""
        return self._step(
            self.whole.join(lookup_df, self.key),
            lambda df: df.join(F.broadcast(lookup_df.where(self.is_hot)), self.key),
        )

    def with_totals(self, **aggregates: Column) -> Self:
        """Add per-key aggregates to every row."""
        key_window = Window.partitionBy(self.key)

        def transform_slices(df: DataFrame) -> DataFrame:
            agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
            return df.join(
                F.broadcast(df.groupBy(self.key).agg(*agg_exprs)), self.key, "left"
            )

        window_cols = {name: expr.over(key_window) for name, expr in aggregates.items()}
        return self._step(self.whole.withColumns(window_cols), transform_slices)

    def with_previous(self, name: str = "previous") -> Self:
        """Add the order columns of the key's previous row as a struct, null on its first row."""
        sort_key = F.struct(*self.order)
        return self._carry(name, F.lag(sort_key).over, sort_key, F.max, F.coalesce)

    def with_next(self, name: str = "next") -> Self:
        """Add the order columns of the key's next row as a struct, null on its last row."""
        sort_key = F.struct(*self.order)
        return self._carry(
            name, F.lead(sort_key).over, sort_key, F.min, F.coalesce, F.desc
        )

    def with_running_sum(self, name: str, value: Column) -> Self:
        """Add the per-key running sum of a non-null `value`, including the current row."""

        def add_carry(slice_sum: Column, carry: Column) -> Column:
            return slice_sum + F.coalesce(carry, F.lit(0))

        return self._carry(
            name, _running_aggregate(F.sum(value)), value, F.sum, add_carry
        )

    def with_running_max(self, name: str, value: Column) -> Self:
        """Add the per-key running maximum, including the current row and ignoring nulls."""
        return self._carry(
            name, _running_aggregate(F.max(value)), value, F.max, F.greatest
        )

    def _carry(
        self,
        name: str,
        window_fn: Callable[[WindowSpec], Column],
        value: Column,
        agg_fn: Callable[[Column | str], Column],
        combine_fn: Callable[[Column, Column], Column],
        sort_direction: Callable[[str], Column] = F.asc,
    ) -> Self:
        """Add a window column, combined for hot keys with `value` aggregated over prior slices."""
        key_window = Window.partitionBy(self.key).orderBy(*self.order)
        slice_window = Window.partitionBy(self.key, _SLICE_COLUMN).orderBy(*self.order)
        cross_slice_window = Window.partitionBy(self.key).orderBy(
            sort_direction(_SLICE_COLUMN)
        )
        carry_window = cross_slice_window.rowsBetween(Window.unboundedPreceding, -1)

        def transform_slices(df: DataFrame) -> DataFrame:
            carry_df = (
                df.groupBy(self.key, _SLICE_COLUMN)
                .agg(agg_fn(value).alias(_CARRY_COLUMN))
                .withColumn(_CARRY_COLUMN, agg_fn(_CARRY_COLUMN).over(carry_window))
            )
            return (
                df.withColumn(name, window_fn(slice_window))
                .join(F.broadcast(carry_df), [self.key, _SLICE_COLUMN], "left")
                .withColumn(name, combine_fn(F.col(name), F.col(_CARRY_COLUMN)))
                .drop(_CARRY_COLUMN)
            )

        return self._step(
            self.whole.withColumn(name, window_fn(key_window)), transform_slices
        )

    def _step(
        self, regular_df: DataFrame, transform_slices: Callable[[DataFrame], DataFrame]
    ) -> Self:
        sliced_df = None if self.sliced is None else transform_slices(self.sliced)
        return replace(self, whole=regular_df, sliced=sliced_df)


def _running_aggregate(aggregate: Column) -> Callable[[WindowSpec], Column]:
    return lambda window: aggregate.over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def _sample_range_boundaries(df: DataFrame, sort_key: Column) -> list[str]:
    """Return ascending range boundaries, as JSON, for about `salt_bucket_count` balanced slices."""
    sample_size = _SAMPLES_PER_SLICE * salt_bucket_count(df.sparkSession)
    sample_df = df.sample(sample_size / max(df.count(), sample_size), SAMPLE_SEED)
    sampled_keys = F.sort_array(F.collect_list(sort_key))
    boundaries = F.filter(
        sampled_keys, lambda _, i: (i > 0) & (i % _SAMPLES_PER_SLICE == 0)
    )
    return sample_df.agg(
        F.transform(boundaries, lambda x: F.to_json(x, _BOUNDARY_JSON_OPTIONS))
    ).first()[0]


def _with_slice_number(
    df: DataFrame, sort_key: Column, boundaries: Sequence[str]
) -> DataFrame:
    """Add each row's slice number: the count of boundaries at or below its sort key.

    This is range partitioning with the boundaries fixed in the plan, so slices are deterministic
    across re-evaluations and task retries. The binary search is unrolled into one projection per
    bit of the slice number, which keeps it eligible for code generation.
    """
    boundaries_type = df.select(F.array(sort_key)).schema[0].dataType
    slice_number = F.col(_SLICE_COLUMN)
    df = df.withColumn(_SLICE_COLUMN, F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        boundary = F.get(
            F.from_json(
                F.lit(f"[{midpoints}]"), boundaries_type, _BOUNDARY_JSON_OPTIONS
            ),
            slice_number,
        )
        df = df.withColumn(
            _SLICE_COLUMN, slice_number * 2 + indicator(boundary <= sort_key)
        )
    return df
