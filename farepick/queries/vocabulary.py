"""Queries that fit and apply the categorical vocabulary and report its coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farepick.operators import vocabulary
from farepick.queries.tables import category_codes, train_offers, load_test_offers
from farepick.schema import CATEGORICAL_COLUMNS, ID
from farepick.sources.outputs import save_table
from farepick.sources.workspace import new_scratch_path


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign integer codes to the values of each categorical column and save the vocabulary."""
    return save_table(
        vocabulary.fit_vocabulary(train_offers(spark, data_dir)),
        new_scratch_path(spark, "vocabulary"),
    )


def apply_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categorical columns of the test offers with the saved vocabulary."""
    offers = load_test_offers(spark, data_dir).selectExpr(ID, *CATEGORICAL_COLUMNS)
    return vocabulary.apply_vocabulary(
        offers, category_codes(spark, data_dir)
    ).selectExpr(*offers.columns)


def unseen_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-vocabulary values in the test offers."""
    return vocabulary.build_coverage_report(
        load_test_offers(spark, data_dir), category_codes(spark, data_dir)
    )


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each categorical column."""
    return vocabulary.estimate_category_counts(train_offers(spark, data_dir))
