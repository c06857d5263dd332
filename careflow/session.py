"""Session helpers: a configured builder and the shared work folder.

Jobs that cut lineage, keep streaming state or store tables write below the
folder named by ``spark.checkpoint.dir``. On a cluster that setting must name
shared storage; it is read from the session and only filled in for a local
session that has none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "careflow") -> SparkSession:
    """A session with adaptive execution on and the web UI off, sized for local runs."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without one gets a fresh folder under the system temp
    directory; any other session must name shared storage itself.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="careflow-checkpoint-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/careflow-{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog-safe unique name for a database or view of one run."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make ``careflow`` importable by Python workers of a local session, once.

    Jobs that run Python on executors (Arrow-batched maps and pandas UDFs)
    refer to functions of this package. A local session's workers may start
    in another folder, so the package is zipped once and added with
    ``addPyFile``. On a cluster the package is expected on the executors
    already (installed, or passed with ``--py-files``), and nothing is done.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_careflow_shipped", False) or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="careflow-pyfiles-"), "careflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._careflow_shipped = True


# Rows per partition for the range-partitioned, ordered operators: a few
# hundred MB of narrow rows, which fits comfortably in an executor.
DEFAULT_ROWS_PER_PARTITION = 4_000_000


def partitions_for(*frames, rows_per_partition: int = DEFAULT_ROWS_PER_PARTITION) -> int:
    """Partition count for a range shuffle of ``frames``: one per core at least,
    more once a partition would exceed ``rows_per_partition`` rows.

    Counting a Parquet scan reads only footers, so this costs one light job.
    """
    spark = frames[0].sparkSession
    rows = sum(df.count() for df in frames)
    return max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_partition))
