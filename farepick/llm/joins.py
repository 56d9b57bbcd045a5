"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, desc

from farepick.functions.sql import quoted
from farepick.llm.tasks import temp_column_name
from farepick.sources.sizes import is_broadcastable


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join a materialized ``lookup_df`` that has one row per ``join_key``, using null-safe equality.

    A small lookup table is broadcast. Otherwise only the entries for the hottest keys are broadcast, one key per
    shuffle partition, and the remaining rows are shuffled: none of their keys can exceed the average partition size.
    That strategy scans ``df`` more than once, so it should be read directly from storage.
    """
    temp_col = temp_column_name("key")

    def join_null_safe(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        join_condition = col(quoted(join_key)).eqNullSafe(col(temp_col))
        return left.join(
            right.withColumnRenamed(join_key, temp_col), join_condition, how
        ).drop(temp_col)

    if is_broadcastable(lookup_df):
        return join_null_safe(df, broadcast(lookup_df), "left")
    key_counts = df.groupBy(quoted(join_key)).agg(count("*").alias(temp_col))
    top_counts = key_counts.orderBy(desc(temp_col), quoted(join_key)).limit(
        get_shuffle_partitions(df.sparkSession)
    )
    hot_keys = broadcast(top_counts.drop(temp_col))
    broadcast_joined = join_null_safe(
        join_null_safe(df, hot_keys, "semi"),
        broadcast(join_null_safe(lookup_df, hot_keys, "semi")),
        "left",
    )
    shuffle_joined = join_null_safe(
        join_null_safe(df, hot_keys, "anti"), lookup_df.hint("merge"), "left"
    )
    return broadcast_joined.union(shuffle_joined)
