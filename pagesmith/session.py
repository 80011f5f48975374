"""Session-level helpers: table locations and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that cut lineage or write tables put their files below it, so that a lost
    executor or a restarted driver finds them again. It is read from the session
    (``spark.checkpoint.dir``) and never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for checkpoints and tables"
        )
    return root.rstrip("/")


# Version of the folder layout below the shared root.
LAYOUT = "v1"


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path below the shared root. ``fresh=True`` appends a unique run folder."""
    path = "/".join([shared_root(spark), "pagesmith", LAYOUT, *parts])
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written below the shared folder and read from there: cut lineage, and sizes that
    the planner knows."""
    path = work_path(df.sparkSession, "stored", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reaches."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


_SHIPPED_FLAG = "pagesmith.python.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per session).

    Operators that run Python on executors (reply checks, model calls, fetches) call
    this; the package is zipped below the shared folder when that is a local path and
    added with ``addPyFile``, which serves it to every executor."""
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    import shutil
    import tempfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    try:
        root = shared_root(spark)
    except RuntimeError:
        root = ""
    local = root.startswith("file:") or root.startswith("/")
    base = root[len("file:"):] if root.startswith("file:") else root
    target_dir = os.path.join(base, "pagesmith", "pyfiles") if local else tempfile.mkdtemp(prefix="pyfiles-")
    os.makedirs(target_dir, exist_ok=True)
    stem = os.path.join(target_dir, f"pagesmith-{uuid.uuid4().hex[:8]}")
    archive = shutil.make_archive(stem, "zip", root_dir=os.path.dirname(pkg_dir), base_dir="pagesmith")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")


def job_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A path below the shared root for one job's output over one input folder, so jobs
    over different inputs never share a table."""
    import hashlib

    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return work_path(spark, *parts, tag)
