"""Session settings sized for the input, for jobs run on a cluster.

The operators rely on adaptive execution: it coalesces small shuffle
partitions, converts joins to broadcasts from measured sizes, and splits
skewed join partitions. Shuffle and scan partitions are sized so one task
handles about ``target_partition_bytes``; streaming state goes to RocksDB
so large per-key state (join buffers, count windows, running totals) does
not live on the JVM heap.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1 << 20


def scale_settings(
    input_bytes: int, total_cores: int, target_partition_bytes: int = 128 * MB, broadcast_bytes: int = 64 * MB
) -> dict[str, str]:
    """Settings for reading about ``input_bytes`` on ``total_cores`` executor cores."""
    partitions = max(2 * total_cores, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def apply_unset(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    """Set each setting the cluster did not set explicitly at startup; returns what was set.

    Values given to the session when it was built win. Settings that cannot
    change at run time are skipped.
    """
    fixed = spark.sparkContext.getConf()
    applied = {}
    for key, value in settings.items():
        if fixed.contains(key) or not spark.conf.isModifiable(key):
            continue
        spark.conf.set(key, value)
        applied[key] = value
    return applied
