"""Session helpers: a tuned local session for tests and tools, and the shared work folder.

Jobs that cut lineage or keep streaming state need a folder every executor can reach. On a
cluster that folder is the one named by ``spark.checkpoint.dir``; it is read from the session
and never invented. Only a local-mode session without the setting gets a fresh folder of its
own, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_LOCAL_WORK: dict[int, str] = {}


def local_session(cores: int = 8, app: str = "triageflow", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session sized for small tables: few shuffle partitions, adaptive execution, UTC.

    Without ``checkpoint_dir`` a fresh temporary folder serves as the shared work folder, which
    is right for tests and single-machine runs only.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .config(_CHECKPOINT_KEY, checkpoint_dir or tempfile.mkdtemp(prefix="triageflow-"))
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.files.openCostInBytes", str(1 << 16))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, read from the session.

    A local-mode session with no ``spark.checkpoint.dir`` gets a fresh temporary folder, which is
    then recorded in the session so every later call agrees. Any other session must name one.
    """
    sc = spark.sparkContext
    path = sc.getConf().get(_CHECKPOINT_KEY, None) or _LOCAL_WORK.get(id(sc))
    if not path:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_KEY} to a folder shared by all executors before running this job"
            )
        path = tempfile.mkdtemp(prefix="triageflow-")
        _LOCAL_WORK[id(sc)] = path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder path of the shared work folder (not created; writers create it)."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder so iterative jobs keep short plans.

    A reliable checkpoint survives the loss of the executors that computed it.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str = "stored") -> DataFrame:
    """``df`` written to the shared work folder and read again.

    As ``cut_lineage``, but the optimizer then knows the table's size in bytes, by which it chooses joins.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_if_small(df: DataFrame, limit: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows, else left to the planner.

    The row count is checked first (reading at most ``limit + 1`` rows), so a table that grows
    with the data is never broadcast on trust.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def use_all_cores(df: DataFrame) -> DataFrame:
    """``df`` dealt out evenly when it is read in fewer tasks than the session has cores.

    For costly work on each row of a small table, such as one file of images. A table read in more
    tasks stays where it is, so large inputs are never shuffled. Rows are the same either way.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_HEAP_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (local disk, checkpointed to the shared folder) rather
    than executor heap, unless the session already chose a provider other than the default.

    Exact de-duplication of ids that may be redelivered at any time keeps every id seen; on disk
    that state can grow with the data without exhausting executor memory.
    """
    current = spark.conf.get(_STATE_PROVIDER_KEY, _HEAP_STATE)
    if current == _HEAP_STATE:
        spark.conf.set(_STATE_PROVIDER_KEY, _DISK_STATE)


_BATCH_KEY, _BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000"


def use_small_batches(spark: SparkSession) -> None:
    """Hand rows with long texts to Python 1,000 at a time, unless the session already chose a number.

    A batch is held several times at once, by the executor and its Python worker.
    """
    if spark.conf.get(_BATCH_KEY, _BATCH_ROWS) == _BATCH_ROWS:
        spark.conf.set(_BATCH_KEY, "1000")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    A zip of the package is added to the session's Python files; the driver serves it to every
    executor, so nothing needs to be installed there and no shared folder is involved.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zpath = os.path.join(tempfile.mkdtemp(prefix="triageflow-py-"), "triageflow.zip")
    with zipfile.ZipFile(zpath, "w") as zf:
        for root, _, names in os.walk(pkg_dir):
            for n in names:
                if n.endswith(".py"):
                    full = os.path.join(root, n)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(sc.applicationId)
