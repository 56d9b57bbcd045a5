"""RocksDB state store configuration, which keeps streaming state on disk so it is not limited by memory."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_ROCKSDB_PREFIX = "spark.sql.streaming.stateStore.rocksdb"
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_ROCKSDB_PREFIX}.changelogCheckpointing.enabled": "true",
    f"{_ROCKSDB_PREFIX}.boundedMemoryUsage": "true",
    f"{_ROCKSDB_PREFIX}.maxMemoryUsageMB": "256",
    # With fallocate enabled, each partition preallocates megabytes of disk regardless of its state size.
    f"{_ROCKSDB_PREFIX}.allowFAllocate": "false",
    f"{_ROCKSDB_PREFIX}.trackTotalNumberOfRows": "false",
}

_state_config_lock = threading.Lock()


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB state with bounded memory for queries started in the block. Session settings take precedence."""
    with _state_config_lock:
        session_config = spark.conf.getAll
        added_config = {
            key: value
            for key, value in ROCKSDB_STATE_CONFIG.items()
            if key not in session_config
        }
        for key, value in added_config.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in added_config:
                spark.conf.unset(key)
