"""Column lineage for aggregation components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.tables import COMPONENT_KEY, JOB

AGGREGATION_TABLE = "aud_agg_aggregate"

_RECORD_KEY = (*COMPONENT_KEY, "aud_typefield", "aud_id")
# Maps each pivoted column name to the cell reference it is read from.
_PIVOT_COLUMNS = {
    "source": "INPUT_COLUMN",
    "result": "OUTPUT_COLUMN",
    "operation": "FUNCTION",
}


def build_aggregation_lineage(cells: DataFrame) -> DataFrame:
    """Map input columns to output columns, labelled with the aggregate function or ``GROUPBY``.

    Each record of the ``GROUPBYS`` and ``OPERATIONS`` parameters is pivoted in one aggregation,
    taking the latest value of each cell by ``row_id``. Incomplete records are dropped.
    """
    element_ref = F.col("aud_elementref")
    parameter_name = F.col("aud_typefield")
    cell = F.struct("row_id", F.col("aud_valueelementref").alias("value"))
    latest_cells = (
        F.max(F.when(element_ref == ref, cell)).alias(name)
        for name, ref in _PIVOT_COLUMNS.items()
    )
    is_group_by = parameter_name == "GROUPBYS"
    return (
        cells.filter(F.col("aud_componentname").startswith("tAggregate"))
        .filter(
            parameter_name.isin("GROUPBYS", "OPERATIONS")
            & element_ref.isin(*_PIVOT_COLUMNS.values())
        )
        .filter(F.col("aud_componentvalue").isNotNull() & F.col("aud_id").isNotNull())
        .groupBy(*_RECORD_KEY)
        .agg(*latest_cells)
        .filter(F.col("source").isNotNull() & F.col("result").isNotNull())
        .filter(is_group_by | F.col("operation").isNotNull())
        .select(
            *JOB,
            F.col("aud_componentvalue").alias("component"),
            F.col("source.value").alias("input_column"),
            F.col("result.value").alias("output_column"),
            F.when(is_group_by, "GROUPBY")
            .otherwise(F.col("operation.value"))
            .alias("function_name"),
        )
    )
