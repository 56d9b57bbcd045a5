"""Token files: a corpus stored as one ordered, entropy-coded stream of token ids that can be read in parallel.

Folder layout:

- ``segments``: Parquet shards that form the stream when sorted by file name. Each row is a segment of whole documents:
  their ids and lengths, one frequency table over all its tokens, and the independent rANS blocks that share the table.
- ``shards``: the start offset of each shard in the stream.
- ``manifest.json``: the format parameters. It is written last, so a folder without it is incomplete.

Because frequency tables are per segment, texts are tokenized once, no uncompressed data is stored, and any task can
decode any row without a join. Spark's writer commits the shards, so a lost executor leaves no partial file.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    greatest,
    least,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farepick.functions.sql import quoted
from farepick.llm import rans
from farepick.llm.tasks import limit_arrow_batch_size, share, slice_by_bytes
from farepick.llm.tokenizing import TextEncoder
from farepick.sources.files import read_json, write_json
from farepick.sources.sizes import with_join_hint

FORMAT_METADATA = {
    "format": "rans-tokens",
    "version": 1,
    "scale_bits": rans.SCALE_BITS,
    "lanes": rans.LANES,
}

_SEGMENT_SCHEMA = """
    shard int, offset long, n_tokens long, doc_ids array<{}>, lengths array<long>, frequencies binary,
    blocks array<struct<n_tokens: int, checkpoint: binary, words: binary, crc32: long>>
"""
# Segments are megabytes in size and already compressed. Spark reads a row group at a time, so keep row groups small.
_SEGMENT_WRITE_OPTIONS = {
    "compression": "uncompressed",
    "parquet.block.row.count.limit": 2,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "parquet.statistics.truncate.length": 16,
}


class _LazyEncoder:
    """Loads the tokenizer on first use. When broadcast, it persists in each Python worker along with its word cache."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    @cached_property
    def encoder(self) -> TextEncoder:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return TextEncoder(self._definition)


def _rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes`` of text, without splitting any row."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        *full_slices, last_slice = slice_by_bytes(batch["text"], target_bytes)
        yield from (batch[row_slice] for row_slice in full_slices)
        pending = [batch[last_slice]]
    yield from pending


def _sort_documents(documents: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort documents, breaking ties by input partition id so that heavily duplicated rows spread across shards."""
    sort_keys = {f"key_{i}": col(quoted(name)) for i, name in enumerate(order)}
    df = documents.select(
        "doc_id", "text", *(key.alias(name) for name, key in sort_keys.items())
    )
    df = df.withColumn("task", spark_partition_id())
    return df.orderBy(
        *map(asc_nulls_last, [*sort_keys, "doc_id"]), xxhash64("text"), "task"
    )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    segment_bytes: int = 4 << 20,
    block_tokens: int = 1 << 14,
    order: Sequence[str] = (),
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to a new ``folder`` in ``doc_id`` order.

    ``tokenizer_file`` is a tokenizers JSON file on the driver; it is broadcast to the executors. Each segment holds
    about ``segment_bytes`` of text, which bounds task memory, and is encoded in blocks of ``block_tokens``. Columns
    in ``order`` take precedence over ``doc_id`` as sort keys, with nulls last.

    A null or empty text yields only the end id, and invalid UTF-8 becomes U+FFFD. A text longer than a segment is
    encoded whole, in a larger segment. Null ids sort last. Ties on id are broken by a hash of the text, and duplicate
    rows are preserved. Other columns are ignored. Empty input produces files that read back as empty.
    """
    if block_tokens < 1 or block_tokens % rans.LANES:
        raise ValueError(
            f"A block's tokens must be a positive multiple of {rans.LANES}"
        )
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    limit_arrow_batch_size(spark)
    id_type = documents.select("doc_id").dtypes[0][1]
    schema = StructType.fromDDL(_SEGMENT_SCHEMA.format(id_type))
    arrow_schema = to_arrow_schema(schema)
    broadcast_encoder = share(spark, _LazyEncoder(tokenizer_json))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in _rebatch_by_bytes(batches, segment_bytes):
            ids, lengths = broadcast_encoder.value.encoder.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            frequencies = rans.build_frequency_table(ids)
            segment = {
                "shard": TaskContext.get().partitionId(),
                "offset": offset,
                "n_tokens": len(ids),
                "doc_ids": batch["doc_id"].to_pylist(),
                "lengths": lengths + 1,
                "frequencies": zlib.compress(frequencies, 1),
                "blocks": rans.encode(ids, frequencies, block_tokens),
            }
            yield pa.RecordBatch.from_pylist([segment], arrow_schema)
            offset += len(ids)

    text = (
        make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
        .cast("binary")
        .alias("text")
    )
    segments = (
        _sort_documents(documents, order)
        .select("doc_id", text)
        .mapInArrow(encode_partition, schema)
    )
    segments.write.options(**_SEGMENT_WRITE_OPTIONS).parquet(f"{folder}/segments")

    # The unpartitioned window only sees one row per shard, i.e. per write task.
    sizes = (
        spark.read.schema(schema)
        .parquet(f"{folder}/segments")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n"))
    )
    sizes.selectExpr(
        "shard", "sum(n) OVER (ORDER BY shard) - n AS shard_start"
    ).write.parquet(f"{folder}/shards")
    tokenizer_hash = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    manifest = {
        **FORMAT_METADATA,
        "id_type": id_type,
        "end_id": end_id,
        "tokenizer_sha256": tokenizer_hash,
    }
    write_json(spark, f"{folder}/manifest.json", manifest)


def _decode_blocks(segment: dict, block_slice: slice = slice(None)) -> np.ndarray:
    frequencies = np.frombuffer(zlib.decompress(segment["frequencies"]), "<u4")
    return rans.decode(
        [rans.Block(**block) for block in segment["blocks"][block_slice]], frequencies
    )


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


class TokenFileReader:
    """Reads the output of ``write_token_files``, verifying the checksum of every decoded block."""

    def __init__(self, spark: SparkSession, folder: str):
        self.manifest = read_json(spark, f"{folder}/manifest.json")
        if not FORMAT_METADATA.items() <= self.manifest.items():
            raise ValueError(f"{folder} is in another format than {FORMAT_METADATA}")
        limit_arrow_batch_size(spark)
        segments = spark.read.schema(
            _SEGMENT_SCHEMA.format(self.manifest["id_type"])
        ).parquet(f"{folder}/segments")
        shards = spark.read.schema("shard int, shard_start long").parquet(
            f"{folder}/shards"
        )
        self._segments = segments.join(with_join_hint(shards), "shard").selectExpr(
            "*", "shard_start + offset AS start"
        )

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, optionally, ``ids``."""

        def decode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _iter_single_row_batches(batches):
                segment = row.to_pylist()[0]
                ids, doc_offsets = _decode_blocks(segment), np.cumsum(
                    [0, *segment["lengths"]]
                )
                columns = {
                    "doc_id": row["doc_ids"].flatten(),
                    "start": segment["start"] + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids_crc32": [
                        rans.checksum(doc_tokens)
                        for doc_tokens in np.split(ids, doc_offsets[1:-1])
                    ],
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(
                        doc_offsets.astype(np.int32), ids.astype(np.int32)
                    )
                yield pa.record_batch(columns)

        schema = f"doc_id {self.manifest['id_type']}, start long, n_tokens long, ids_crc32 long"
        return self._segments.mapInArrow(
            decode_partition, schema + ", ids array<int>" * with_ids
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as (``start``, ``ids``) chunks, decoding only overlapping blocks."""

        def decode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _iter_single_row_batches(batches):
                segment = row.to_pylist()[0]
                block_offsets = segment["start"] + np.cumsum(
                    [0, *(block["n_tokens"] for block in segment["blocks"])]
                )
                chunk_start = max(start, segment["start"])
                first_block = np.searchsorted(block_offsets, chunk_start, "right") - 1
                ids = _decode_blocks(
                    segment, slice(first_block, np.searchsorted(block_offsets, stop))
                )
                chunk = ids[
                    chunk_start
                    - block_offsets[first_block] : stop
                    - block_offsets[first_block]
                ].astype(np.int32)
                yield pa.record_batch({"start": [chunk_start], "ids": [chunk]})

        overlap = least(col("start") + col("n_tokens"), lit(stop)) - greatest(
            "start", lit(start)
        )
        overlapping_segments = self._segments.where(overlap > 0).select(
            "start", "frequencies", "blocks"
        )
        return overlapping_segments.mapInArrow(
            decode_partition, "start long, ids array<int>"
        )
