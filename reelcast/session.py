"""SparkSession builders tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The streaming vocabulary has one entry per person, which would outgrow the default on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": _ROCKS_DB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Boosting checkpoints its residuals periodically, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression more than doubles planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs rerun the same plans, so cache their generated code under a single class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
_LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.sql.shuffle.partitions": "8",
    # Batch jobs need throughput from the garbage collector, not short pauses.
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m",
}


def build_session(
    app_name: str = "reelcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """The master, memory and ``spark.checkpoint.dir`` are left to ``spark-submit`` or to ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )


def local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session for tests and experiments."""
    return build_session(
        settings={"spark.master": f"local[{cores}]"}
        | _LOCAL_SETTINGS
        | dict(settings or {})
    )
