"""Ranks and running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joblens.operators.snapshots import snapshot


def add_prefix_sum(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    amount: Column | int = 1,
) -> DataFrame:
    """Add column ``name`` with the sum of ``amount`` over the preceding rows of each row's group.

    By default this is the row's zero-based rank. Rows are range-partitioned into roughly equal
    parts, so a task processes one range, or one total per range, rather than a whole group. Nulls
    form a group like any other value. ``order_by`` should have no ties, and ``df`` is read twice.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = snapshot(partitioned).rows.withColumn(
        "_group", F.struct(F.lit(0), *group_by)
    )

    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_ranges = (
        Window.partitionBy("_group").orderBy("_range").rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    # Within a range, only a group that continues from the previous range has an offset.
    offsets = snapshot(
        partitioned.groupBy("_group", "_range")
        .agg(F.sum(F.lit(amount)).alias("_total"))
        .select(
            "_group", "_range", F.sum("_total").over(preceding_ranges).alias("_offset")
        )
        .filter(F.col("_offset").isNotNull())
    )
    return (
        partitioned.withColumn(
            name, F.coalesce(F.sum(F.lit(amount)).over(preceding_rows), F.lit(0))
        )
        .join(offsets.lookup, ["_group", "_range"], "left")
        .select(
            *df.columns, (F.col(name) + F.coalesce("_offset", F.lit(0))).alias(name)
        )
    )


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the integer quotient, which stays exact beyond the precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))
