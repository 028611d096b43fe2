"""Session settings and the shared folders jobs write to.

Jobs never pick machine-local folders on a cluster: output tables and stream
progress live under the folder the cluster names in ``spark.checkpoint.dir``
(or under ``footfall.output.dir`` when that is set).  Where neither is set, a
local session gets a private folder and a cluster session an error.
"""

from __future__ import annotations

import contextlib
import contextvars
import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every footfall session relies on.  UTC is required because all
#: daily shards are UTC days; AQE re-plans joins from measured sizes and splits
#: skewed join partitions at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "footfall",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create (or reuse) a session with footfall's defaults.

    On a cluster the master and resources come from ``spark-submit``; pass the
    shuffle partition count that fits the data volume there.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> None:
    """Apply the settings a job needs to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    checkpoint_dir(spark)
    _send_package(spark)


_SENT: set[str] = set()


def _send_package(spark: SparkSession) -> None:
    """Send this package to the session's tasks once, so that they can import it."""
    sc = spark.sparkContext
    if sc.applicationId not in _SENT:
        package = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="footfall-package-"), "footfall")
        sc.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package),
                                         os.path.basename(package)))
        _SENT.add(sc.applicationId)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a private one only in a local session without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        configured = tempfile.mkdtemp(prefix="footfall-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder that holds the output tables."""
    configured = spark.conf.get("footfall.output.dir", None)
    if configured:
        return configured
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    # setCheckpointDir adds a random sub-folder; tables sit next to it so that
    # every job of the session sees the same tables.
    return os.path.join(os.path.dirname(base.rstrip("/")), "tables")


def state_root(spark: SparkSession) -> str:
    """Folder that holds stream progress (checkpoints of streaming queries)."""
    configured = spark.conf.get("footfall.state.dir", None)
    if configured:
        return configured
    return os.path.join(os.path.dirname(output_root(spark).rstrip("/")), "streams")


@contextlib.contextmanager
def open_days(spark: SparkSession, days: int = 32):
    """Let a task write up to ``days`` partitions of a table at once while this block runs.

    Spark otherwise sorts all rows by partition before it writes them, also those
    already in order that :func:`footfall.sources.sinks.write_days` unfolds.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(days))
    try:
        yield
    finally:
        spark.conf.set(key, before)


_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders staged in the current scope; each thread has its own.
_STAGED: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("staged", default=None)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared area that no other call gets; nothing is created yet."""
    base = os.path.join(os.path.dirname(output_root(spark).rstrip("/")), "stages")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def stage(df: DataFrame, name: str = "stage", keep: bool = False) -> DataFrame:
    """Write ``df`` once to a fresh folder in the shared area and read it back.

    Used where a plan reads one intermediate result several times: the
    branches then scan the written files instead of recomputing the whole
    upstream plan, and the data survives the loss of the executors that
    computed it.  Each call writes a new folder, so concurrent jobs never
    collide.  Inside :func:`staging_scope` the folder is removed when the
    scope ends, unless ``keep`` is set.  The write's shuffle files go as soon as it ends, so a long
    chain of stages needs the disk of its largest one.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    staged = _STAGED.get()
    if staged is not None and not keep:
        staged.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def staging_scope(spark: SparkSession):
    """Remove the folders :func:`stage` writes inside this block when it ends.

    Only use it around work whose results are written before the block ends:
    a DataFrame that still reads a staged folder cannot run afterwards.
    """
    made: list[str] = []
    token = _STAGED.set(made)
    try:
        yield
    finally:
        _STAGED.reset(token)
        for path in made:
            _remove(spark, path)


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path for it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is such a path, on whatever file system it names."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this process staged, on whatever file system holds it."""
    fs, hadoop_path = _file_system(spark, path)
    fs.delete(hadoop_path, True)
