"""Session settings sized to the data.

Spark's defaults (200 shuffle partitions, 128 MB file splits, in-memory state
for streams) suit neither a laptop nor a cluster reading tens of terabytes.
``recommended_settings`` sizes them from the bytes a job reads and the cores
it runs on; pass the result to ``SparkSession.builder.config(map=...)``.
"""

from __future__ import annotations

import math

MB = 1024 * 1024
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def recommended_settings(input_bytes: int, total_cores: int, partition_bytes: int = 128 * MB,
                         streaming_state: bool = False) -> dict[str, str]:
    """Settings for a job reading ``input_bytes`` on ``total_cores`` cores.

    Shuffle partitions start at one per ``partition_bytes`` of input (at least
    one per core) and adaptive execution coalesces the small ones at run time
    and splits skewed join partitions. File splits match the partition size.
    With ``streaming_state`` the state store keeps its rows in RocksDB on
    local disk instead of the executor heap, for dedupe state that grows with
    every key ever seen.
    """
    shuffle_partitions = max(total_cores, math.ceil(input_bytes / partition_bytes))
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.parquet.filterPushdown": "true",
    }
    if streaming_state:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_STATE_STORE
    return settings
