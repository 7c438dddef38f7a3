"""Where jobs keep the tables, checkpoints and stream state they write, and how much one task gets.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``.  A
local session without that setting gets a fresh temporary folder, which is then
recorded as the session's checkpoint folder; a cluster session without it is an
error, since executors cannot share a machine-local folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="retail-lake-"))
    return sc.getCheckpointDir().rstrip("/")


def run_id() -> str:
    """Unique id of one run of a job; ids sort in the order the runs started."""
    now = time.time_ns()
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(now // 10**9))}{now % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{run_id()}"


#: Most bytes that a task should read from files or from a shuffle.  Both are compressed; the rows that a task sorts or
#: counts may take twenty times as much memory.
TASK_BYTES = {"spark.sql.files.maxPartitionBytes": 32 << 20, "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20}

#: Partitions that a shuffle starts with at least; Spark then joins small ones.  Counting and sorting takes memory for all rows
#: of a partition.  With up to 200, tasks write shuffled rows out as they come; with more, they would gather them in memory.
FIRST_PARTITIONS = 200
_FIRST = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """What runs within is split into tasks of at most ``TASK_BYTES`` where Spark can choose, however few partitions the session has.

    A task that counts or sorts by key gets more only if a shuffle is larger than ``FIRST_PARTITIONS`` times that.
    """
    in_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    wanted = {name: size for name, size in TASK_BYTES.items() if in_bytes(spark.conf.get(name)) > size}
    if int(spark.conf.get(_FIRST, None) or spark.conf.get("spark.sql.shuffle.partitions")) < FIRST_PARTITIONS:
        wanted[_FIRST] = FIRST_PARTITIONS
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
