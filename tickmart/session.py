"""Session settings and the shared work folder.

Jobs that write intermediate tables (landed bronze files, silver tables,
stream checkpoints) put them under the shared folder named by the cluster in
``spark.checkpoint.dir``.  That folder must be visible to every executor, so
the library never falls back to a machine-local temporary folder: callers
that run without the setting (tests, notebooks) set it on the session.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that suit the jobs at any scale: adaptive execution re-plans joins
# and coalesces small shuffle partitions at run time, and skewed join
# partitions are split.  Time zone is UTC so ad-hoc output matches the jobs,
# which compute in UTC whatever the session zone is.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "tickmart", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``.  Only a single-machine session
    (``local`` master) without the setting gets a fresh temporary folder of
    its own; anywhere else a missing setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tickmart-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/tickmart/{job}/run-{uuid.uuid4().hex[:12]}"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List folders in some tasks per core; a task for every small folder takes longer to start than to run.

    Reads are listed when they are defined, streams also while they run.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), 8 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def many_files_per_task(spark: SparkSession) -> Iterator[None]:
    """Read small files some hundred to a task; Spark's default of 32 makes tens of thousands of short tasks.

    Reads are dealt to tasks when they run, not when they are defined.
    """
    setting = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "256k")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor.

    Needed where it is not installed on the executors; a small archive goes to
    each of them once per application.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="tickmart-package-"), "tickmart")
        root, name = os.path.split(package)
        context.addPyFile(shutil.make_archive(archive, "zip", root_dir=root, base_dir=name))
        _shipped.add(context.applicationId)
