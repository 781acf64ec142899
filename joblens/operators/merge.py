"""Set-based upsert, insert and delete operations for keyed tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblens.operators.windows import first_per_key


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(*dfs[:mid]).unionByName(
        union_all(*dfs[mid:]), allowMissingColumns=True
    )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a join side that is about as large as its source table.

    Audit tables compress so well that millions of rows can fall under Spark's broadcast threshold,
    which is checked against size on disk.
    """
    return rows.hint("merge")


def _union_with_incoming_flag(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    return union_all(
        existing.withColumn("_incoming", F.lit(False)),
        incoming.withColumn("_incoming", F.lit(True)),
    )


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
    preserve: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key: the last incoming row by ``order_by``, else the last existing row.

    Updated rows keep their existing values in the ``preserve`` columns. Null keys compare as equal.
    Rows are partially aggregated per key before the shuffle.
    """
    combined = _union_with_incoming_flag(existing, incoming)
    desc_order = [F.desc(column) for column in order_by]
    merged = first_per_key(combined, key, F.desc("_incoming"), *desc_order).drop(
        "_incoming"
    )
    if not preserve:
        return merged
    preserved = first_per_key(combined, key, "_incoming", *desc_order).select(
        *(F.col(column).alias(f"_kept_{column}") for column in (*key, *preserve))
    )
    join_condition = [
        F.col(column).eqNullSafe(F.col(f"_kept_{column}")) for column in key
    ]
    return merged.join(disable_broadcast(preserved), join_condition).select(
        *(F.col(f"_kept_{c}").alias(c) if c in preserve else c for c in merged.columns)
    )


def insert_missing(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key: the existing row, else the first incoming row by ``order_by``."""
    return first_per_key(
        _union_with_incoming_flag(existing, incoming), key, "_incoming", *order_by
    ).drop("_incoming")


def build_lookup_table(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key with its ``aggregates``, for joining to data that may have hot keys.

    Spark only splits a skewed join when both sides come directly from a shuffle, but it would reuse
    the partitioning of a plain ``groupBy(*key)``. Grouping by a struct of the key prevents that.
    """
    key_struct = F.struct(*key).alias("_key")
    if not aggregates:
        return rows.select(key_struct).distinct().select("_key.*")
    return rows.groupBy(key_struct).agg(*aggregates).select("_key.*", "*").drop("_key")


def _join_on_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return rows.join(build_lookup_table(keys, keys.columns), keys.columns, how).select(
        *rows.columns
    )


def delete_matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` to ``keys`` on all columns of ``keys``. Nulls never match."""
    return _join_on_keys(rows, keys, "left_anti")


def keep_matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``. Nulls never match."""
    return _join_on_keys(rows, keys, "left_semi")


def mark_matching(rows: DataFrame, keys: DataFrame, mark: str) -> DataFrame:
    """Add a boolean column named ``mark`` that is true for rows ``keep_matching`` would return."""
    flagged_keys = build_lookup_table(keys, keys.columns).withColumn(mark, F.lit(True))
    return rows.join(flagged_keys, keys.columns, "left").select(
        *rows.columns, F.col(mark).isNotNull().alias(mark)
    )
