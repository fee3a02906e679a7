"""Where jobs keep their intermediate and output tables, and how big a table
may be before it is no longer broadcast.

Jobs never invent a storage location: intermediate tables go under the shared
folder the cluster names as its checkpoint directory, which every executor can
reach and which survives the loss of any one executor.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a computed lookup table may have and still be shipped
# to every executor.  A row of these lookups is a key and a few numbers, so the
# bound keeps a broadcast well under a hundred megabytes.
BROADCAST_MAX_ROWS = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; jobs write their tables below it.

    On a cluster it must be configured (``spark.checkpoint.dir``, storage all
    executors share).  A ``local`` session, where driver and executors are
    one process, gets a fresh temporary folder when none is configured.
    """
    sc = spark.sparkContext
    current = sc._jsc.getCheckpointDir()
    if current.isPresent():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="stationwise-")
    if configured:
        sc.setCheckpointDir(configured)
        return sc._jsc.getCheckpointDir().get()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: set it to a folder every executor can reach"
    )


_scopes = threading.local()


def track_output(path: str) -> str:
    """Record ``path`` in the innermost ``scratch_scope``, if any."""
    stack = getattr(_scopes, "stack", None)
    if stack:
        stack[-1].append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete, on leaving the block, the scratch folders created inside it.

    Only folders this process made in the block (staged batches, lookup
    tables) are removed, never a path that came from an argument or from the
    data.  Used around one micro-batch or one merge, after its commit, so a
    long-running load does not pile up staging data.
    """
    stack = getattr(_scopes, "stack", None)
    if stack is None:
        stack = _scopes.stack = []
    stack.append([])
    try:
        yield
    finally:
        created = stack.pop()
        jvm = spark._jvm
        conf = spark._jsc.hadoopConfiguration()
        for path in created:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate data, removed at the end of the
    enclosing ``scratch_scope`` (kept when there is none)."""
    return track_output(new_output_dir(spark, name))


def materialize(df: DataFrame, name: str = "staged") -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint directory and
    return the written copy.

    Used where a result is read more than once (a size check and a join, or
    several reports): the plan above it runs exactly once, and the lineage is
    cut, so a lost executor recomputes from the written copy.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame, rows: int, per_task: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` so that a task has some ``per_task`` of ``rows``.

    For steps that make many rows of each one they read: adaptive execution sizes
    tasks by what they read, and would give such a step too few.
    """
    return df.repartition(rows // per_task + 1, *keys)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` materialized once, marked for broadcast when it has at most
    ``max_rows`` rows.

    Beyond the bound the join planner is left free to shuffle both sides (and
    adaptive execution to split skewed partitions).
    """
    staged = materialize(df, "lookup")
    return F.broadcast(staged) if staged.count() <= max_rows else staged
