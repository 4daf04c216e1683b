"""Spark session defaults and the shared working folder for written tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.wafscope.workDir"


def build_session(app_name: str = "wafscope", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    Adaptive execution stays on so that joins against small lookups become
    broadcasts only after their real size is measured, skewed partitions are
    split, and small shuffle partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def use_configured_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write to the folder the session names.

    A ``spark.checkpoint.dir`` set on the session is handed to the Spark
    context when the context has none yet.  Raises when no folder is named.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to shared storage")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for tables this library writes between steps.

    Uses ``spark.wafscope.workDir`` when set, else a ``wafscope`` folder
    inside the session's checkpoint folder.  Both must name shared storage on
    a cluster; nothing here falls back to a machine-local folder.
    """
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        ckpt = checkpoint_dir(spark)
        if not ckpt:
            raise RuntimeError(
                "no shared folder configured: set spark.checkpoint.dir "
                f"(or {WORK_DIR_CONF}) to a folder every executor can reach")
        base = ckpt.rstrip("/") + "/wafscope"
    return "/".join([base.rstrip("/"), *parts])


def ship_with_tasks(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Modules whose functions run inside tasks (pandas UDFs, ``mapInPandas``)
    call this at import, so executors need not have this package installed;
    a cluster that installs it (or gets it through ``--py-files``) works the
    same way.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
