"""Base class for streaming jobs, handling checkpoints, result tables and query execution."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farepick.sources.inputs import (
    OPTIONAL_OFFER_COLUMNS,
    validate_file_schemas,
    list_files,
    read_parquet_stream,
)
from farepick.sources.keyed_table import KeyedTable
from farepick.sources.workspace import short_lived_scratch
from farepick.streaming.state import disk_backed_state


class StreamJob(ABC):
    """Reads files with the ``arrivals`` schema and incrementally updates a result under ``folder``."""

    arrivals: StructType

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def result(self) -> DataFrame | None:
        """Return the stored result as of the last completed micro-batch, or None if none has completed."""

    def _further_columns(self, source_path: str) -> StructType:
        """Return the schema of optional columns to read in addition to ``arrivals``."""
        return StructType()

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to ``_apply``."""
        return stream_df

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored result with a micro-batch of new or changed rows."""

    def start(
        self,
        source_path: str,
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute". Without one, process available files and stop."""
        extra_schema = self._further_columns(source_path)
        validated_uris = set()
        schema = StructType([*self.arrivals, *extra_schema])

        @short_lived_scratch()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Missing columns would be read as nulls, so validate all new files before processing the batch.
            uris, partition_columns = list_files(self.spark, source_path)
            new_uris = [uri for uri in uris if uri not in validated_uris]
            validate_file_schemas(
                self.spark,
                new_uris,
                schema,
                [*OPTIONAL_OFFER_COLUMNS, *extra_schema.names, *partition_columns],
            )
            validated_uris.clear()
            validated_uris.update(uris)
            self._apply(batch_df, batch_id)

        stream_df = self._transform(
            read_parquet_stream(self.spark, source_path, schema, files_per_batch)
        )
        writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with disk_backed_state(self.spark):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(
        self, source_path: str, files_per_batch: int | None = None
    ) -> DataFrame | None:
        """Process the files that have arrived since the last run, and return the result."""
        self.start(source_path, files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def _table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return a table owned by this job. Upserts use the batch ID as their version, making replays idempotent."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", keys)
