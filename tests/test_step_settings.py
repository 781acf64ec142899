"""Test that concurrent steps do not reset each other's Spark local properties."""

from functools import partial
from threading import Barrier

from joblens.plans.steps import Step, run_steps
from joblens.sources.warehouse import Warehouse

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_step_keeps_batch_limit_when_concurrent_step_finishes(spark, tmp_path):
    sc, observed_limits = spark.sparkContext, []
    wait_at_barrier = partial(Barrier(2).wait, 60)

    # Spark sets local properties like this one when a query starts and resets them when it ends.
    def set_and_read_limit():
        sc.setLocalProperty(MAX_BATCH_BYTES_KEY, "4m")
        wait_at_barrier()
        wait_at_barrier()
        observed_limits.append(sc.getLocalProperty(MAX_BATCH_BYTES_KEY))

    def reset_limit():
        wait_at_barrier()
        sc.setLocalProperty(MAX_BATCH_BYTES_KEY, None)
        wait_at_barrier()

    steps = [
        Step("parse", "files", set_and_read_limit),
        Step("derive", "links", reset_limit),
    ]
    run_steps(Warehouse(spark, str(tmp_path)), steps)
    assert observed_limits == ["4m"]
