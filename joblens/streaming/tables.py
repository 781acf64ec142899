"""Shared micro-batch processing for tables maintained by a stream.

These streams accept arbitrarily late rows, so a watermark could never evict Spark's own state.
State is stored in a warehouse table instead. Each batch is merged into the partitions of the jobs
it contains, and files superseded by earlier batches are cleaned up.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from joblens.operators.constraints import REJECT_REASON
from joblens.plans.steps import Step, run_steps
from joblens.sources.warehouse import Warehouse

# Takes a micro-batch and its run ID, and returns the steps to run, grouped into phases.
BatchPlan = Callable[[DataFrame, str], list[list[Step]]]


def build_reject_step(table_name: str, get_rows: Callable[[], DataFrame]) -> Step:
    """Build a step that appends any rows with a reject reason to a table's side output."""

    def get_rejected_rows() -> DataFrame | None:
        rejected_df = get_rows().filter(F.col(REJECT_REASON).isNotNull())
        return None if rejected_df.isEmpty() else rejected_df

    return Step("reject", table_name, get_rejected_rows, append=True)


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    plan_batch: BatchPlan,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that runs the steps from ``plan_batch`` for each micro-batch.

    The query triggers every ``interval``. If that is None, it processes the available data and stops.

    Writes are tagged with the query ID, which persists in the checkpoint, and the batch ID, so a
    batch replayed after a restart skips the writes it already completed. Readers have one full
    batch to finish before the files they are reading can be deleted.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        run_id = f"{query_id}.{batch_id}"
        phases = plan_batch(batch_df, run_id)
        run_steps(warehouse, *phases, run_id=run_id)
        for step in (step for phase in phases for step in phase if not step.append):
            warehouse.free(step.table, open_runs=[run_id])

    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
    if interval is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=interval).start()
