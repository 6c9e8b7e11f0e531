"""Spark session settings."""

import os
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Fixed at application startup.
_APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Most jobs start with the same transformations; these three settings let them reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied unless overridden by spark-submit, the cluster defaults or the caller.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # AQE coalesces excess shuffle partitions but never adds any, so start high.
    "spark.sql.shuffle.partitions": "4096",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
}

# Tune the JVM for batch jobs: throughput GC, larger initial heap and metaspace, and huge pages if available.
_LOCAL_JAVA_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:InitialRAMPercentage=12"
    " -XX:MetaspaceSize=512m -XX:+UseTransparentHugePages"
)

# Rows can grow to twenty times their compressed size while a task sorts or groups them.
_SMALL_TASK_BYTES = 16 * 1024**2
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; master and sizing come from spark-submit."""
    merged_settings = {**_APPLICATION_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("tillhouse")
        .config(map=merged_settings)
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for name, value in _SQL_DEFAULTS.items():
        if name not in merged_settings and not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def build_local_session(
    cores: int | None = None,
    settings: Mapping[str, str] | None = None,
    memory: str = "6g",
) -> SparkSession:
    """Return a local-mode session, tuned so that small inputs still use every core."""
    cores = cores or os.cpu_count() or 1
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": _LOCAL_JAVA_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }
    return build_session({**local_settings, **(settings or {})})


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session and override its SQL settings without affecting the original."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    return cloned_session


def clone_small_task_session(spark: SparkSession) -> SparkSession:
    """Clone a session, capping partition sizes so that each task can sort its input in memory."""
    sizes = {
        name: min(get_setting_bytes(spark, name), _SMALL_TASK_BYTES)
        for name in _TASK_SIZE_SETTINGS
    }
    return clone_session(spark, {name: str(size) for name, size in sizes.items()})


def get_setting_bytes(spark: SparkSession, name: str) -> int:
    """Return the value of a size setting, such as ``32m``, in bytes."""
    setting = spark.conf.get(name).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind ``df`` to a cloned session so that downstream actions use ``settings``."""
    return bind_to_session(df, clone_session(df.sparkSession, settings))


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind a DataFrame's logical plan to another session in the same application."""
    view_name = f"tillhouse_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        # Dropping the view through the public API would also uncache ``df``.
        spark._jsparkSession.sessionState().catalog().dropGlobalTempView(view_name)
