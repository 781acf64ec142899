"""Table constraints that flag invalid rows with a reason rather than drop them or fail the job."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblens.operators.merge import delete_matching, mark_matching, disable_broadcast

# Rows with a non-null value in this column are routed to the table's side output on write.
REJECT_REASON = "reject_reason"


def reject_where(rows: DataFrame, condition: Column, reason: Column | str) -> DataFrame:
    """Set the reject reason on rows that match ``condition`` and are not already rejected."""
    reject_reason = F.when(condition, reason)
    if REJECT_REASON in rows.columns:
        reject_reason = F.coalesce(REJECT_REASON, reject_reason)
    return rows.withColumn(REJECT_REASON, reject_reason)


def reject_null_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Reject rows that have a null in any ``key`` column."""
    has_null_key = reduce(or_, (F.col(column).isNull() for column in key), F.lit(False))
    return reject_where(rows, has_null_key, "null_key")


def validate_append(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    max_lengths: Mapping[str, int],
) -> DataFrame:
    """Validate incoming rows against primary key and column length constraints.

    The reject reason is the first that applies: ``null_key``, ``too_long``, or ``duplicate_key``
    when an existing row or an accepted row with a lower ``row_id`` has the same key.
    """
    validated = reject_null_keys(incoming, key)
    for column, max_length in max_lengths.items():
        validated = reject_where(validated, F.length(column) > max_length, "too_long")
    min_row_ids = (
        validated.filter(F.col(REJECT_REASON).isNull())
        .groupBy(*key)
        .agg(F.min("row_id").alias("row_id"))
    )
    # Join back on the unique row id so that duplicates of a hot key are spread across all tasks.
    accepted_ids = delete_matching(
        min_row_ids, disable_broadcast(existing.select(*key))
    ).select("row_id")
    validated = mark_matching(validated, disable_broadcast(accepted_ids), "_accepted")
    return reject_where(validated, ~F.col("_accepted"), "duplicate_key").drop(
        "_accepted"
    )
