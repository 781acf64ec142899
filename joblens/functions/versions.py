"""Column expressions for sorting job versions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Limit each segment to 18 digits so that it fits in a 64-bit integer.
_NUMERIC_VERSION_PATTERN = r"\A[0-9]{1,18}+(?:\.[0-9]{1,18}+)*+\z"


def parse_numeric_version(version: Column) -> Column:
    """Parse a version into an integer array, so 0.10 sorts after 0.9; null if it is not numeric."""
    return F.when(
        version.rlike(_NUMERIC_VERSION_PATTERN),
        F.split(version, r"\.").cast("array<long>"),
    )
