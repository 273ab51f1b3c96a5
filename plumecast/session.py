"""Set up the SparkSession and the directory shared by the driver and executors."""

import atexit
import shutil
import tempfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries keep state for every key seen, so use RocksDB to keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A run has hundreds of stages; the default of 100 cache entries causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site per column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:InitialRAMPercentage=12 -XX:ReservedCodeCacheSize=512m"
)


def build_session(
    local_cores: int | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if `local_cores` is set and otherwise on the `spark-submit` master."""
    spark_conf = dict(_DEFAULT_SPARK_CONF)
    if local_cores:
        spark_conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.driver.memory": "12g",
            "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": str(local_cores),
            # Allow files of only a few megabytes to be split across all cores.
            "spark.sql.files.openCostInBytes": "1m",
        }
    return (
        SparkSession.builder.appName("plumecast")
        .config(map=spark_conf | dict(conf or {}))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB for the rest of the session, unless a limit is already configured.

    The JVM and the Python worker both retain off-heap memory for the largest batch they have processed.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and unnamed outputs: `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or _create_temp_dir())
    return configured_dir or sc.getCheckpointDir()


def _create_temp_dir() -> str:
    """Create a temporary directory whose checkpoints are deleted on exit. Outputs are kept."""
    temp_dir = Path(tempfile.mkdtemp(prefix="plumecast-"))

    @atexit.register
    def remove_checkpoints() -> None:
        for checkpoint in list(temp_dir.glob("*/rdd-*")):
            shutil.rmtree(checkpoint, ignore_errors=True)

    return str(temp_dir)
