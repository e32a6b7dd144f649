"""Session helpers: a tuned local session for development and tests, and the
shared work folder used to cut lineage (checkpoints, staged tables)."""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# handling, Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Fitted tree ensembles (hundreds of deep trees) are assembled on the
    # driver; this only applies when the session launches its own JVM.
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "vigilmap", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for lineage cuts.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, a local session uses a folder inside its SQL warehouse; a
    cluster's must be named, since executors share no local folder.
    The context's checkpoint folder is set to the
    result when unset so that ``DataFrame.checkpoint()`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        wh = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = wh.rstrip("/") + "/_vigilmap_work"
    try:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
    except Exception:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work root for one run's output."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ship_with_tasks(module_name: str) -> None:
    """Serialise the functions of a module by value when they run in tasks.

    Executors then need only PySpark, numpy and pandas, not this package on
    their import path (it may be deployed on the driver alone)."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
