"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
import threading
import uuid
from functools import cache

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_FOLDER_LOCK = threading.Lock()


@cache
def _create_local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="joblens-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Where no such folder is set, a session on one machine gets a temporary one that goes when the
    process ends, and a cluster gets an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        with _FOLDER_LOCK:
            root = _create_local_folder().name
    return f"{root.rstrip('/')}/joblens-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared scratch folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
