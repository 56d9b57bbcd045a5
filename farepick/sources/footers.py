"""Schema discovery for Parquet tables, reading only the file footers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from farepick.functions.sql import aggregate, create_literal_df
from farepick.schema import STRING
from farepick.sources.files import read_parquet_footer

# Size of the driver's thread pool. A Spark job is only worthwhile for more files than this.
_NUM_READERS = 16


def read_distinct_schemas(
    spark: SparkSession, uris: Sequence[str]
) -> dict[str, pa.Schema]:
    """Return the distinct schemas of the given files, each keyed by the path of the first file that has it.

    Large file lists are read by a Spark job. Footers its Python tasks cannot access are read on the driver via Hadoop.
    """
    if len(uris) > _NUM_READERS:
        files_df = create_literal_df(spark, zip(uris), {"uri": STRING}).repartition(
            "uri"
        )
        fingerprints_df = files_df.mapInArrow(
            _add_schema_fingerprints, "uri string, kind binary"
        )
        uris = [
            row.uri
            for row in aggregate(fingerprints_df, ["kind"], {"uri": "min(uri)"})
            .select("uri")
            .collect()
        ]
    paths = sorted(map(unquote, uris))
    with ThreadPoolExecutor(_NUM_READERS) as pool:
        schemas_by_path: dict[str, pa.Schema] = {}
        for path, file_schema in zip(
            paths, pool.map(partial(_read_schema_via_hadoop, spark), paths)
        ):
            if file_schema not in schemas_by_path.values():
                schemas_by_path[path] = file_schema
    return schemas_by_path


def _read_schema_via_hadoop(spark: SparkSession, path: str) -> pa.Schema:
    return pq.read_schema(pa.BufferReader(read_parquet_footer(spark, path)))


def _get_schema_fingerprint(uri: str) -> bytes:
    """Return the serialized schema, or the URI as a unique fingerprint if PyArrow cannot open the file."""
    try:
        file_system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        return (
            pq.read_schema(path, filesystem=file_system)
            .remove_metadata()
            .serialize()
            .to_pybytes()
        )
    except (OSError, pa.ArrowException):
        return uri.encode()


def _add_schema_fingerprints(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "kind",
            pa.array(
                map(_get_schema_fingerprint, batch["uri"].to_pylist()), pa.binary()
            ),
        )
