"""Session settings the jobs rely on.

All market times are UTC instants, so every job pins the session time zone
to UTC before it builds a plan (dates and hours are resolved when a plan is
analysed). Intermediate and stored tables live under a shared folder: the
``ampgrid.lake.root`` setting when given, else a folder inside the cluster's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "ampgrid.lake.root"


def get_spark() -> SparkSession:
    """The active session, or a new one with the settings the jobs expect."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    return (
        SparkSession.builder.appName("ampgrid")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every date and hour is a UTC one."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Read from ``spark.checkpoint.dir``. Only when it is unset on a local
    master (tests, a laptop) is a private folder created and registered.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        current = spark.sparkContext.getCheckpointDir()
        if current is None:
            spark.sparkContext.setCheckpointDir(conf)
        return conf
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and tables"
        )
    path = tempfile.mkdtemp(prefix="ampgrid-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def lake_root(spark: SparkSession) -> str:
    """Root folder of the stored silver, gold and mart tables."""
    conf = spark.conf.get(LAKE_ROOT_CONF, None)
    if conf:
        return conf.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/ampgrid-lake"


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run under the lake root."""
    return f"{lake_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def ship_by_value(module_name: str) -> None:
    """Send the functions of a module to Python workers by value, so executor
    code runs without this package installed on the workers."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
