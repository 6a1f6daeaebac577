"""Build a SparkSession with the configuration that the jobs rely on."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_CONFIG = {
    # Adaptive query execution splits skewed join and output partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keep planning overhead low for jobs that repeat the same plans every few minutes.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

_CLUSTER_CONFIG = {
    # Keep streaming state on disk so that a backlog of open runs does not fill the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_LOCAL_CONFIG = {
    # Parallelize even small files and shuffles across all cores.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
    # Skip .crc files: Parquet has its own checksums, and sidecars double the cost of small files.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    # Listing a few hundred local folders on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    local_cores: int | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without ``local_cores``, ``spark-submit`` sets the master."""
    options = _COMMON_CONFIG | (_LOCAL_CONFIG if local_cores else _CLUSTER_CONFIG)
    if local_cores:
        options["spark.master"] = f"local[{local_cores}]"
        options["spark.sql.shuffle.partitions"] = str(local_cores)
    options |= overrides or {}
    return SparkSession.builder.appName("nightporter").config(map=options).getOrCreate()
