"""Session helpers: the settings every job in this package assumes, and the
shared work folder that checkpoints and job tables live under."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on. Times are UTC everywhere; adaptive execution
# coalesces small shuffle partitions and splits skewed ones at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (dedup, join buffers, aggregates) in RocksDB, off the
    # JVM heap, so large state spills to local disk instead of failing.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Commit only each batch's state changes, not a full snapshot per batch.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ship_package() -> None:
    """Send this package's code with the Python functions Spark runs in tasks.

    Functions of an importable package are normally pickled by reference and
    re-imported on the executors; registering the package for pickling by
    value lets tasks run where it is not installed. Idempotent.
    """
    from pyspark import cloudpickle

    import tidemark
    cloudpickle.register_pickle_by_value(tidemark)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, written job tables and lineage cuts go below it, so
    they survive the loss of any executor. When the session names no
    checkpoint folder, one is set below the warehouse folder
    (``spark.sql.warehouse.dir``), which a cluster keeps on shared storage.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(warehouse.rstrip("/") + "/_checkpoints")
        root = sc.getCheckpointDir()
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`work_root`."""
    return "/".join([work_root(spark).rstrip("/"), *parts])


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder below the work root that the caller made for itself."""
    files, path = _file_system(spark, folder)
    files.delete(path, True)


def _file_system(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, folder: str) -> bool:
    files, path = _file_system(spark, folder)
    return files.exists(path)


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly below ``folder``; none if it is missing."""
    files, path = _file_system(spark, folder)
    if not files.exists(path):
        return []
    return sorted(status.getPath().getName() for status in files.listStatus(path) if status.isDirectory())
