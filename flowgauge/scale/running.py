"""Running aggregates over series that are pre-aggregated to one row per sort key."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_BLOCK_COLUMN = "_block"
_BLOCK_OFFSET_COLUMN = "_opening"


def so_far(period: str | Column, *keys: str) -> WindowSpec:
    """Return a window from the start of each series through the current row.

    Each series is sorted in one task. That is the cheapest plan for hourly or coarser totals,
    which have at most 8,784 rows a year; finer series should use `with_running_aggregates`.
    """
    return (
        Window.partitionBy(*keys)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def with_running_aggregates(
    rows: DataFrame,
    running: Mapping[str, str],
    *,
    order: Sequence[str],
    block: Column,
    keys: Sequence[str] = (),
    overall: Mapping[str, str] | None = None,
    aggregate: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add cumulative (`running`) and whole-series (`overall`) sums or maxima to each row.

    Both map output column names to input column names. `block` splits a series into contiguous
    blocks and must be non-decreasing along `order`. Each block gets an offset row holding the
    aggregate of all preceding blocks, so blocks can be processed independently and in parallel.
    Only the per-block totals are sorted across a whole series.
    """
    overall = overall or {}
    input_cols = list(dict.fromkeys([*running.values(), *overall.values()]))
    rows_with_block = rows.withColumn(_BLOCK_COLUMN, block)
    series_window = Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN)
    preceding_blocks = series_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = (
        rows_with_block.groupBy(*keys, _BLOCK_COLUMN)
        .agg(*(aggregate(col).alias(col) for col in input_cols))
        .select(
            *keys,
            _BLOCK_COLUMN,
            F.lit(True).alias(_BLOCK_OFFSET_COLUMN),
            *(aggregate(col).over(preceding_blocks).alias(col) for col in input_cols),
            *(
                aggregate(col).over(all_blocks).alias(name)
                for name, col in overall.items()
            ),
        )
    )
    block_window = (
        Window.partitionBy(*keys, _BLOCK_COLUMN)
        .orderBy(F.asc_nulls_last(_BLOCK_OFFSET_COLUMN), *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    output_cols = {
        **{name: aggregate(col).over(block_window) for name, col in running.items()},
        **{name: F.first(name).over(block_window) for name in overall},
    }
    return (
        rows_with_block.unionByName(block_offsets, allowMissingColumns=True)
        .withColumns(output_cols)
        .where(F.col(_BLOCK_OFFSET_COLUMN).isNull())
        .drop(_BLOCK_COLUMN, _BLOCK_OFFSET_COLUMN)
    )
