"""Session settings and the shared working folder of a conversion.

Jobs that must cut lineage or stage output write under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so staged tables survive the loss of any one of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` from the session (or the checkpoint folder
    set on the SparkContext).  It is the cluster's job to name it; a missing
    setting is an error rather than a silent fall-back to local disk.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; name a folder that every executor shares"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/chainloom/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used where one expensive result (decoded blocks) feeds several branches,
    so the Python decoder runs once, and in iterative jobs.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes that a Python worker gets at a time.  Spark's own 64 MB are held twice while the next batch arrives.
INPUT_BATCH = "4m"


def map_in_small_batches(df: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """``mapInArrow`` whose workers get small batches, unless the session names a size itself.

    Blocks are large rows, so Spark's limit of 10,000 rows does not bound
    them, and a worker's memory would follow the size of its task's input.
    """
    spark = df.sparkSession
    if spark.conf.get(BATCH_KEY, None) is None:
        spark.conf.set(BATCH_KEY, INPUT_BATCH)
    return df.mapInArrow(function, schema)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of a local session.

    Python UDFs and ``mapInArrow`` run in worker processes that import
    ``chainloom``.  On a cluster the package is shipped with
    ``spark-submit --py-files``; in local mode, when the package's folder is
    not on the workers' ``PYTHONPATH``, a zip of it is added with
    ``addPyFile`` once per SparkContext.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    _SHIPPED.add(key)
    if not sc.master.startswith("local"):
        return
    here = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(here)
    python_path = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    if parent in [os.path.abspath(p) for p in python_path if p]:
        return
    target = os.path.join(tempfile.mkdtemp(prefix="chainloom-"), "chainloom.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for dirpath, _, files in os.walk(here):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
