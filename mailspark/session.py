"""Spark session helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def local_session(app: str = "mailspark", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs (UI off, AQE on, UTC)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", os.environ.get("MAILSPARK_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A local run without that setting gets a private folder; a cluster needs the
    setting, since its executors cannot share a folder of the driver's machine.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        d = tempfile.mkdtemp(prefix="mailspark-ckpt-")
        sc.setCheckpointDir(d)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(d)
    return d


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    The written table cuts the lineage (lost executors do not recompute the
    plan behind it) and is computed exactly once; readers of it get column
    pruning and filter pushdown from the Parquet scan.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Tables derived from input files, by (application, checkpoint folder, name,
# parameters, input state): the written path of each.
_DERIVED: dict[tuple, str] = {}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_state(spark: SparkSession, path: str) -> tuple:
    """Bytes, file count and modification time of ``path`` (file metadata only)."""
    p, fs = _fs(spark, path)
    summary = fs.getContentSummary(p)
    return summary.getLength(), summary.getFileCount(), fs.getFileStatus(p).getModificationTime()


def derived_table(spark: SparkSession, name: str, inputs: list[str], params: tuple,
                  build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``build()`` derives from the files ``inputs``, written once per session.

    An ingest product such as the parsed event table is what every report of
    a log reads; the first job of a session writes it (``materialize``), and
    later jobs with the same parameters read that copy for as long as the
    input files are unchanged in size, count and modification time.  A
    changed input, or a copy that has gone, is built again.
    """
    states = tuple((path, input_state(spark, path)) for path in inputs)
    key = (spark.sparkContext.applicationId, checkpoint_dir(spark), name, params, states)
    path = _DERIVED.get(key)
    if path is not None:
        p, fs = _fs(spark, path)
        if fs.exists(p):
            return spark.read.parquet(path)
    path = fresh_path(spark, name)
    build().write.parquet(path)
    _DERIVED[key] = path
    return spark.read.parquet(path)
