"""Readers that validate Parquet inputs against their expected schemas before processing starts."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from farepick import schema
from farepick.functions.sql import extend, quoted
from farepick.sources.files import escape_glob, is_file
from farepick.sources.footers import read_distinct_schemas

# Offer columns that are never used directly as features, so an export may omit them.
OPTIONAL_OFFER_COLUMNS = frozenset(
    [
        "miniRules0_percentage",
        "miniRules1_percentage",
        "pricingInfo_passengerCount",
        *schema.segment_columns(*schema.SEGMENT_ATTRIBUTES, segments=[3]),
    ]
)

# Types that Arrow and Spark are known to read identically from Parquet.
_SIMPLE_ARROW_TYPES = {
    pa.bool_(),
    pa.int32(),
    pa.int64(),
    pa.float32(),
    pa.float64(),
    pa.string(),
    pa.timestamp("us"),
}


class SchemaError(ValueError):
    """Raised when an input is missing a required column or has a column of the wrong type."""


def validate_schema(
    actual_schema: StructType,
    expected_schema: StructType,
    source: str,
    optional: Collection[str] = (),
) -> None:
    """Raise a ``SchemaError`` listing any missing required columns and type mismatches."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            if field.name not in optional:
                errors.append(f"required column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")


def validate_file_schemas(
    spark: SparkSession,
    uris: Sequence[str],
    expected_schema: StructType,
    optional: Collection[str] = (),
) -> list[pa.Schema]:
    """Validate every file against the expected schema and return the distinct file schemas."""
    schemas_by_path = read_distinct_schemas(spark, uris)
    for path, file_schema in schemas_by_path.items():
        if _has_only_simple_types(file_schema):
            spark_schema = from_arrow_schema(file_schema, prefer_timestamp_ntz=True)
        else:
            spark_schema = _restore_nanosecond_timestamps(
                spark.read.parquet(escape_glob(path)), file_schema
            ).schema
        validate_schema(spark_schema, expected_schema, path, optional)
    return list(schemas_by_path.values())


def list_files(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """Return a table's data file URIs and partition column names."""
    listing_df = spark.read.schema(StructType()).parquet(path)
    return listing_df.inputFiles(), listing_df.columns


def read_validated_parquet(
    spark: SparkSession,
    path: str,
    expected_schema: StructType,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read a Parquet table after validating the schema of each file. Extra columns are preserved."""
    uris, partition_columns = list_files(spark, path)
    file_schemas = validate_file_schemas(
        spark, uris, expected_schema, [*optional, *partition_columns]
    )
    if len(file_schemas) == 1 and _has_only_simple_types(file_schemas[0]):
        df = spark.read.schema(
            from_arrow_schema(file_schemas[0], prefer_timestamp_ntz=True)
        ).parquet(path)
    else:
        df = spark.read.parquet(path, mergeSchema=True)
        df = _restore_nanosecond_timestamps(df, file_schemas[0])
    casts = {
        field.name: df[field.name].cast(field.dataType)
        for field in expected_schema
        if field.name in partition_columns
    }
    return df.withColumns(casts) if casts else df


def _has_only_simple_types(file_schema: pa.Schema) -> bool:
    return set(file_schema.types) <= _SIMPLE_ARROW_TYPES


def _restore_nanosecond_timestamps(df: DataFrame, file_schema: pa.Schema) -> DataFrame:
    """Convert nanosecond columns back to timestamps. Spark reads them as longs, and only if the session allows it."""
    timestamp_template = (
        "timestampadd(MICROSECOND, {} div 1000, TIMESTAMP_NTZ'1970-01-01')"
    )
    nanosecond_columns = (
        field.name for field in file_schema if field.type == pa.timestamp("ns")
    )
    long_columns = (
        name for name in nanosecond_columns if df.schema[name].dataType == schema.LONG
    )
    return extend(
        df, {name: timestamp_template.format(quoted(name)) for name in long_columns}
    )


def read_offers(
    spark: SparkSession, path: str, optional: Collection[str] = OPTIONAL_OFFER_COLUMNS
) -> DataFrame:
    """Read labelled offers, dropping the pandas index column left by the export."""
    return read_validated_parquet(
        spark, path, schema.LABELLED_OFFERS_SCHEMA, optional
    ).drop(schema.PANDAS_INDEX_COLUMN)


def read_unlabelled_offers(spark: SparkSession, path: str) -> DataFrame:
    """Read offers to be ranked, setting ``selected`` to 0 so they share the schema of labelled offers."""
    offers_df = read_validated_parquet(
        spark, path, schema.UNLABELLED_OFFERS_SCHEMA, OPTIONAL_OFFER_COLUMNS
    )
    return extend(offers_df.drop(schema.PANDAS_INDEX_COLUMN), {schema.LABEL: "0L"})


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the change feed of labelled offers."""
    return read_validated_parquet(
        spark, path, schema.OFFER_FEED_SCHEMA, OPTIONAL_OFFER_COLUMNS
    ).drop(schema.PANDAS_INDEX_COLUMN)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read a single ranker's scores for labelled offers."""
    return read_validated_parquet(spark, path, schema.SCORED_OFFERS_SCHEMA)


def read_member_scores(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Return ensemble member scores and their column names (``score_0``, ``score_1``, ...) in numeric order."""
    df = read_validated_parquet(
        spark, path, schema.SCORED_OFFERS_SCHEMA, optional=[schema.SCORE]
    )
    score_columns = [name for name in df.columns if re.fullmatch(r"score_\d+", name)]
    if not score_columns:
        raise SchemaError(f"{path}: required column score_0 is missing")
    return df, sorted(score_columns, key=lambda name: int(name.removeprefix("score_")))


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved categorical encoding vocabulary."""
    return read_validated_parquet(spark, path, schema.VOCABULARY_SCHEMA)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    expected_schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with the given schema."""
    reader = spark.readStream.schema(expected_schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        # The file source only accepts directories and globs, so express the file path as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)
