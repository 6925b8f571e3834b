"""Session setup for running the jobs and queries."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution with skew handling,
# UTC as the session zone, Arrow for pandas exchange, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "streamtally", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the default settings plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession, folder: str) -> None:
    """Make this package importable by Python workers (pandas UDFs, foreach).

    Zips the package into ``folder`` on the driver and adds it with
    ``addPyFile``; Spark copies it to every executor.  Not needed when the
    package is installed on the cluster or passed with ``--py-files``.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    os.makedirs(folder, exist_ok=True)
    archive = shutil.make_archive(os.path.join(folder, "streamtally"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="streamtally")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
