"""Maintain a keyed parameter table from a stream of duplicate and late-arriving audit rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from joblens.operators.constraints import REJECT_REASON, reject_null_keys
from joblens.plans.steps import Step
from joblens.sources.warehouse import PartitionUpdate, Warehouse
from joblens.streaming.tables import build_reject_step, start
from joblens.tables import PARAMETERS, Table

LIVE_PARAMETERS = Table(
    "live_parameters",
    f"""{" ".join(PARAMETERS.key)} row_id:long aud_componentname aud_field aud_show:flag
    aud_valueelementnode exec_date:time first_seen:time rows_seen:long""",
    PARAMETERS.key,
)
REJECTED_PARAMETERS = "live_parameters_rejected"


def follow_parameters(
    parameters_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of parameter rows into ``LIVE_PARAMETERS``.

    The table stores the latest row for each key, along with the key's earliest ``exec_date``
    (``first_seen``) and row count (``rows_seen``).
    """
    warehouse = warehouse.as_sole_writer()
    table = LIVE_PARAMETERS
    value_columns = [name for name in PARAMETERS.column_names if name not in table.key]

    def plan_batch(batch_df: DataFrame, _run_id: str) -> list[list[Step]]:
        validated_df = reject_null_keys(batch_df, table.key)
        valid_df = validated_df.filter(F.col(REJECT_REASON).isNull())

        def build_partition_update() -> PartitionUpdate:
            affected_partitions = warehouse.partitions_of(table.name, valid_df)
            merged_df = (
                valid_df.withColumns(
                    {"first_seen": F.col("exec_date"), "rows_seen": F.lit(1)}
                )
                .select(*table.column_names)
                .unionByName(
                    warehouse.read(
                        table.name, table.schema, partitions=affected_partitions
                    )
                )
                .groupBy(*table.key)
                .agg(
                    F.max_by(
                        F.struct(*value_columns), F.struct("exec_date", "row_id")
                    ).alias("newest"),
                    F.min("first_seen").alias("first_seen"),
                    F.sum("rows_seen").alias("rows_seen"),
                )
                .select(*table.key, "newest.*", "first_seen", "rows_seen")
            )
            return PartitionUpdate(merged_df, table.owner, affected_partitions)

        upsert_step = Step("upsert", table.name, build_partition_update)
        return [
            [upsert_step, build_reject_step(REJECTED_PARAMETERS, lambda: validated_df)]
        ]

    return start(parameters_df, warehouse, table.name, plan_batch, interval)
