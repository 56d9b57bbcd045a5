"""Writers for job outputs. A rerun overwrites the previous output, but never a directory containing other files."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from farepick.schema import ID, RANKING_SCHEMA, SEARCH_ID
from farepick.sources.files import (
    count_matches,
    is_file,
    resolve_hadoop_path,
    get_local_path,
    write_bytes,
)

_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    n_spark_files = count_matches(spark, path + "/{part-*,_*,.*.crc,.spark-staging-*}")
    if is_file(spark, path) or count_matches(spark, f"{path}/*") > n_spark_files:
        raise FileExistsError(
            f"{path} holds something other than an earlier output; choose another path"
        )


def save_table(
    df: DataFrame, path: str, dictionaries: bool = True, is_whole: bool = True
) -> DataFrame:
    """Write a table as zstd-compressed Parquet and read it back.

    ``dictionaries`` controls dictionary encoding. Tables with hundreds of numeric columns write faster without it, and
    zstd still compresses repeated values. The ``_SUCCESS`` marker is written only if ``is_whole`` is set.
    """
    spark = df.sparkSession
    _check_safe_to_overwrite(spark, path)
    options = {"parquet.enable.dictionary": dictionaries} | (
        {} if is_whole else {_SUCCESS_MARKER_KEY: False}
    )
    df.write.options(**options).parquet(path, mode="overwrite", compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def save_part_files(
    empty_df: DataFrame, path: str, write_parts: Callable[[str], Sequence[str]]
) -> DataFrame:
    """Like ``save_table``, for part files that tasks write directly to a mounted file system with ``empty_df``'s schema.

    ``write_parts`` receives a new staging directory next to the table and returns the file names from successful task
    attempts. Any previous output stays intact until it returns.
    """
    spark = empty_df.sparkSession
    _check_safe_to_overwrite(spark, path)
    file_system, table_path = resolve_hadoop_path(spark, path)
    table_path = file_system.makeQualified(table_path)
    staging_dir = table_path.getParent().suffix(
        f"/.{table_path.getName()}-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(staging_dir)
    try:
        file_names = write_parts(get_local_path(spark, staging_dir.toString()))
        save_table(empty_df, path, is_whole=False)
        for name in file_names:
            if not file_system.rename(
                staging_dir.suffix(f"/{name}"), table_path.suffix(f"/{name}")
            ):
                raise OSError(f"{name} could not be moved to {path}")
        write_bytes(spark, f"{path}/_SUCCESS", b"")
    finally:
        file_system.delete(staging_dir, True)
    return spark.read.schema(empty_df.schema).parquet(path)


def save_ranking(
    ranking_df: DataFrame, path: str, single_file: bool = False
) -> DataFrame:
    """Write ``Id,ranker_id,selected`` as CSV and return it as loaded again.

    Every part file has the header, and the parts taken in name order are in ``Id`` order. ``single_file`` has one
    task write all rows, so it suits only rankings of moderate size.
    """
    spark = ranking_df.sparkSession
    _check_safe_to_overwrite(spark, path)
    sorted_df = ranking_df.select(*RANKING_SCHEMA.names).orderBy(ID)
    (sorted_df.coalesce(1) if single_file else sorted_df).write.csv(
        path, mode="overwrite", **_CSV_OPTIONS
    )
    return read_ranking(spark, path)


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Read a ranking CSV using ``RANKING_SCHEMA``."""
    df = spark.read.csv(
        path,
        schema=RANKING_SCHEMA,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
    return df.fillna({SEARCH_ID: ""})
