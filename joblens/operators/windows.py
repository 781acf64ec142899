"""Window operators that depend on an explicit row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key_columns: Sequence[Column | str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order_by`` order. Null keys compare equal.

    Spark also applies the window group limit before the shuffle, so a hot key shuffles at most one
    row per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*key_columns).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the most recently stored row (highest ``row_id``)."""
    return first_per_key(df, key_columns, F.desc("row_id"))


def _cumulative_window(partition_by: str | list[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def forward_fill(
    value_column: str, condition: Column, partition_by: str, order_by: str
) -> Column:
    """Forward-fill ``value_column`` from the last row matching ``condition``, even if it is null.

    A single task sorts each window partition, so its size must be bounded, e.g. one file's rows.
    """
    matched_value = F.when(condition, F.struct(value_column))
    return F.last(matched_value, ignorenulls=True).over(
        _cumulative_window(partition_by, order_by)
    )[value_column]


def running_count(
    condition: Column, partition_by: str | list[str], order_by: str
) -> Column:
    """Count rows matching ``condition`` up to the current row. Partition size must be bounded."""
    return (
        F.count_if(condition)
        .over(_cumulative_window(partition_by, order_by))
        .cast("int")
    )
