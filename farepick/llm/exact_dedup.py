"""Incremental exact deduplication of a growing corpus using a stateful streaming query.

For every digest seen, RocksDB stores the row count, the ID of the canonical (retained) row, and the locators of the
canonical and first-seen rows. The state never expires and contains no text. Duplicates are aggregated map-side, so a
text with millions of copies causes one update per task. When a row matches a known digest, both texts are fetched by
locator and compared byte for byte, so a hash collision never drops a document.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    getbit,
    lit,
    lower,
    regexp_replace,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farepick.llm.joins import lookup_join
from farepick.sources.files import escape_glob, list_names, write_bytes
from farepick.sources.inputs import read_parquet_stream
from farepick.sources.sizes import with_join_hint
from farepick.sources.workspace import materialize, short_lived_scratch
from farepick.streaming.state import disk_backed_state

# Matches any whitespace run except a single space, which is the common case and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of a text's UTF-8 bytes."""
    return unhex(sha2(text, 256))


def _select_texts_with_locators(source_df: DataFrame) -> DataFrame:
    locator = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    )
    text = regexp_replace(coalesce("text", lit("")), _IRREGULAR_WHITESPACE_PATTERN, " ")
    return source_df.select("doc_id", locator.alias("locator"), text.alias("text"))


def _build_row_bitmaps(locators: DataFrame) -> DataFrame:
    """Materialize locators as per-file row bitmaps, using at most one bit per source row."""
    bits = locators.selectExpr(
        "locator.file",
        "shiftright(locator.row, 6) AS word",
        "int(locator.row & 63) AS bit",
    )
    return materialize(
        bits.groupBy("file", "word").agg(expr("bit_or(shiftleft(1L, bit)) AS bits"))
    )


def _filter_by_bitmaps(source_df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    file = source_df.metadataColumn("_metadata")["file_path"]
    row = source_df.metadataColumn("_metadata")["row_index"]
    is_set = getbit(bitmaps["bits"], row.bitwiseAND(63).cast("int")) == 1
    join_condition = (
        (file == bitmaps["file"]) & (shiftright(row, 6) == bitmaps["word"]) & is_set
    )
    return source_df.join(with_join_hint(bitmaps), join_condition, "semi")


def _duplicate_group_aggregates() -> list[Column]:
    """Return aggregates for the canonical row (first by ID with nulls last, then by locator) and the group size."""
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "locator")
    return [F.min(sort_key).alias("keeper"), count("*").alias("group_size")]


class ExactDeduplicator:
    """Deduplicates documents (``doc_id``, ``text``) arriving as Parquet in ``source``, with state under ``folder``.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. The smallest
    ``doc_id`` in each group is kept, regardless of arrival order. Source files must not be modified or moved, because
    locators reference them.

    A null text is treated as empty, and texts are compared in full. A row with a null ID is kept only if its group has
    no non-null ID. Ties on ID, including duplicate rows, are broken by file name and row index, so every group keeps
    exactly one row. Extra columns are ignored, and empty input produces empty results.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        id_type: str = "long",
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.source = source
        self.folder = folder
        self._digest = digest
        self._arrivals = StructType.fromDDL(f"doc_id {id_type}, text string")
        locator_type = "struct<file: string, row: long>"
        self._ledger_schema = f"""
            digest binary, doc_id {id_type}, locator {locator_type}, first {locator_type}, group_size long,
            keeper struct<lacks_id: boolean, doc_id: {id_type}, locator: {locator_type}>
        """

    def start(
        self, trigger_interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Poll for new files at ``trigger_interval`` (e.g. "1 minute"). If unset, process available files and stop."""
        rows = _select_texts_with_locators(
            read_parquet_stream(
                self.spark, self.source, self._arrivals, files_per_batch
            )
        )
        # Both branches reuse this shuffle of a few small columns, so the texts are scanned and hashed only once.
        digests = rows.select(
            self._digest(col("text")).alias("digest"),
            struct("doc_id", "locator").alias("row"),
        )
        rows = digests.repartition("row").select("digest", "row.*")
        timestamped = rows.withColumn("seen", struct(current_timestamp(), "locator"))
        state = timestamped.groupBy("digest").agg(
            F.min("seen")["locator"].alias("first"), *_duplicate_group_aggregates()
        )
        # Each micro-batch contains the new rows, followed by the updated state of their digests.
        writer = rows.unionByName(
            state, allowMissingColumns=True
        ).writeStream.outputMode("update")
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with disk_backed_state(self.spark):
            return (
                writer.foreachBatch(self._record)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .start()
            )

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process the files that have arrived since the last run, and return ``decisions``."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.decisions()

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` per processed row."""
        batch_dirs = [
            f"{self.folder}/batches/{name}"
            for name in list_names(self.spark, f"{self.folder}/commits/[0-9]*")
        ]
        ledger = self._read(
            [f"{batch_dir}/ledger" for batch_dir in batch_dirs], self._ledger_schema
        )
        collisions = self._read(
            [f"{batch_dir}/collisions" for batch_dir in batch_dirs], "digest binary"
        )

        rows = ledger.filter("locator IS NOT NULL").select(
            "digest", "doc_id", "locator"
        )
        updates = ledger.filter("group_size > 1").groupBy("digest")
        latest_state = updates.agg(F.max(struct("group_size", "keeper")).alias("state"))
        resolved = lookup_join(
            rows, materialize(latest_state.select("digest", "state.*")), "digest"
        )
        if not collisions.isEmpty():
            regrouped = self._by_bytes(rows.join(collisions, "digest", "semi"))
            resolved = resolved.join(collisions, "digest", "anti").unionByName(
                regrouped
            )
        is_unique = col("keeper").isNull()
        return resolved.select(
            "doc_id",
            when(is_unique, col("doc_id"))
            .otherwise(col("keeper.doc_id"))
            .alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (is_unique | (col("locator") == col("keeper.locator"))).alias("kept"),
            lower(F.hex("digest")).alias("digest"),
            "locator",
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated documents with all source columns."""
        source_df = self.spark.read.parquet(self.source, mergeSchema=True)
        return _filter_by_bitmaps(
            source_df, _build_row_bitmaps(self.decisions().filter("kept"))
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch to a new directory, check for collisions, then commit it with a same-named marker file."""
        if list_names(self.spark, f"{self.folder}/commits/{batch_id}-*"):
            # A replayed batch is already written, but it must still be consumed to advance the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        batch_name = f"{batch_id}-{uuid.uuid4().hex}"
        batch_dir = f"{self.folder}/batches/{batch_name}"
        batch_df.write.parquet(f"{batch_dir}/ledger")
        with short_lived_scratch():
            ledger = self._read([f"{batch_dir}/ledger"], self._ledger_schema)
            self._collisions(ledger).write.parquet(f"{batch_dir}/collisions")
        write_bytes(
            self.spark, f"{self.folder}/commits/{batch_name}", b"", replace=False
        )

    def _collisions(self, ledger: DataFrame) -> DataFrame:
        """Return the digests for which a new row's text differs from that of the first-seen row."""
        duplicates = ledger.filter("group_size > 1").select("digest", "first")
        new_rows = lookup_join(
            ledger.filter("locator IS NOT NULL").select("digest", "locator"),
            materialize(duplicates),
            "digest",
        )
        locators = (
            new_rows.filter("first IS NOT NULL")
            .select("locator")
            .union(duplicates.select("first"))
        )
        variants = self._texts_at(locators).select("text").distinct()
        return (
            variants.groupBy(self._digest(col("text")).alias("digest"))
            .count()
            .filter("count > 1")
            .drop("count")
        )

    def _by_bytes(self, rows: DataFrame) -> DataFrame:
        """Group rows by their full text instead of by digest."""
        texts = materialize(self._texts_at(rows))
        grouped = lookup_join(
            texts,
            materialize(texts.groupBy("text").agg(*_duplicate_group_aggregates())),
            "text",
        )
        return grouped.withColumn("digest", self._digest(col("text"))).drop("text")

    def _texts_at(self, locators: DataFrame) -> DataFrame:
        """Fetch texts by locator, reading only the referenced files."""
        bitmaps = _build_row_bitmaps(locators)
        paths = [
            escape_glob(unquote(file))
            for (file,) in bitmaps.select("file").distinct().collect()
        ]
        return _select_texts_with_locators(
            _filter_by_bitmaps(self._read(paths, self._arrivals), bitmaps)
        )

    def _read(self, paths: list[str], schema: str | StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)
