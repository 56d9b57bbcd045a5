"""Queries for loading, validating, splitting and sampling raw offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farepick.operators import data_checks, missing, sampling
from farepick.operators.search_features import (
    filter_large_searches,
    compute_search_boundaries,
)
from farepick.operators.splitting import assign_split_sides
from farepick.queries.tables import train_offers, load_test_offers, with_segment_arrays
from farepick.schema import ID, LABEL, LABELLED_OFFERS_SCHEMA, SEARCH_ID
from farepick.sources.outputs import save_table
from farepick.sources.workspace import new_scratch_path


def load_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union labelled and unlabelled offers under one validated schema, adding a ``source`` column."""
    labelled = train_offers(spark, data_dir, optional=()).selectExpr(
        "'train' AS source", *LABELLED_OFFERS_SCHEMA.names
    )
    unlabelled = load_test_offers(spark, data_dir).selectExpr(
        "'test' AS source", *LABELLED_OFFERS_SCHEMA.names
    )
    return with_segment_arrays(labelled.unionByName(unlabelled))


def audit_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each search has exactly one booking and a consistent context; quarantine offers from invalid searches."""
    offers = train_offers(spark, data_dir)
    audit_dir = new_scratch_path(spark, "audit")
    audit = save_table(data_checks.audit_searches(offers), f"{audit_dir}/searches")
    save_table(
        data_checks.get_quarantined_offers(offers, audit), f"{audit_dir}/quarantine"
    )
    return audit


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw columns and flag constant or mostly null ones, which make poor features."""
    return data_checks.profile_columns(train_offers(spark, data_dir))


def fill_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the labelled offers' numeric and string columns with sentinel values."""
    return with_segment_arrays(
        missing.fill_sentinels(train_offers(spark, data_dir, optional=()))
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each numeric column's missing values and the additional values that training would mask."""
    profile = missing.profile_missing_values(train_offers(spark, data_dir))
    return profile.select("column_name", "n_missing", "target", "shortfall")


def inject_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric columns with values randomly masked until each is at least 0.5% missing."""
    offers = train_offers(spark, data_dir)
    return missing.inject_missing(
        offers.selectExpr(ID, *missing.get_maskable_columns(offers))
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign searches that start in the first 80% of rows to the training split and hold out the rest."""
    return assign_split_sides(train_offers(spark, data_dir))


def holdout_split_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split after exactly 80% of rows, even within a search, to reproduce runs that used a row-level split."""
    return assign_split_sides(train_offers(spark, data_dir), whole_searches=False)


def min_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers from searches large enough to be included in the evaluation metrics."""
    return filter_large_searches(
        train_offers(spark, data_dir).select(ID, SEARCH_ID, LABEL)
    )


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each search's size and its starting row offset when searches are sorted by key."""
    boundaries = compute_search_boundaries(train_offers(spark, data_dir))
    return boundaries.select(SEARCH_ID, "group_size", "group_size_log", "group_start")


def cap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample large searches to about 50 offers for training, keeping all booked offers."""
    return sampling.cap_groups(train_offers(spark, data_dir)).select(
        ID, SEARCH_ID, LABEL
    )


def drop_random_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly drop exactly 10% of searches and return the remaining offers."""
    return sampling.drop_random_groups(train_offers(spark, data_dir), frac=0.1).select(
        ID, SEARCH_ID, LABEL
    )
