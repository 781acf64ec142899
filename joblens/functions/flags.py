"""Parse booleans stored as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(column: str, default: bool | None = None) -> Column:
    """Parse the exact strings ``true`` and ``false``, returning ``default`` for anything else.

    Stricter than a cast, which would also accept ``TRUE``, ``1`` or ``yes``.
    """
    text = F.col(column)
    return F.when(text == "true", True).when(text == "false", False).otherwise(default)
