"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from farepick.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# By default, Parquet buffers 100 rows before checking their size, and Spark reads thousands of rows per batch.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": 16,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}

_scoped_scratch_tables: ContextVar[list[ScratchTable]] = ContextVar("short_lived")


@cache
def _create_local_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='farepick-')}"


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _create_local_root()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/farepick/{prefix}-{uuid.uuid4().hex}"


class ScratchTable:
    """An intermediate result written to a new shared directory that is deleted when the application exits.

    Unlike a cache, it survives executor loss, truncates lineage, supports column pruning, and gives the planner
    accurate size statistics. Set ``large_rows`` when individual rows are megabytes in size.
    """

    def __init__(self, rows: DataFrame, large_rows: bool = False):
        spark = rows.sparkSession
        path = new_scratch_path(spark, "scratch")
        rows.write.options(**_LARGE_ROW_PARQUET_OPTIONS if large_rows else {}).parquet(
            path, compression="zstd"
        )
        self._file_system, self._location = resolve_hadoop_path(spark, path)
        self._file_system.deleteOnExit(self._location)
        self.rows = spark.read.schema(rows.schema).parquet(path)
        _scoped_scratch_tables.get([]).append(self)

    def discard(self) -> None:
        """Delete the table's files immediately. ``rows`` cannot be read afterwards."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to a scratch table and reading them back."""
    return ScratchTable(rows).rows


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the scratch tables this thread created in the block. Intended for long-running applications."""
    tables: list[ScratchTable] = []
    token = _scoped_scratch_tables.set(tables)
    try:
        yield
    finally:
        _scoped_scratch_tables.reset(token)
        for table in tables:
            table.discard()
