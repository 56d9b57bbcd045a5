"""Loaders for the tables in a data directory, and helpers that pack wide results into array columns."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from farepick.functions.sql import array_expr, quoted
from farepick.learning.ensemble import Ensemble
from farepick.operators.feature_table import get_feature_names
from farepick.operators.skew import SkewDetector
from farepick.operators.vectors import FeatureVectors, double_array_expr
from farepick.plans.prepare import FittedOffers, fit
from farepick.plans.settings import Settings
from farepick.schema import (
    CATEGORICAL_COLUMNS,
    MEASURES,
    SEGMENT_ATTRIBUTES,
    STATISTICS,
    Entity,
    segment_columns,
)
from farepick.sources import inputs
from farepick.sources.workspace import new_scratch_path


def table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of a table in the data directory."""
    return f"{data_dir}/{table}.parquet"


def train_offers(
    spark: SparkSession,
    data_dir: str,
    optional: Collection[str] = inputs.OPTIONAL_OFFER_COLUMNS,
) -> DataFrame:
    """Load the labelled offers."""
    return inputs.read_offers(spark, table_path(data_dir, "train_offers"), optional)


def load_test_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unlabelled offers to be ranked."""
    return inputs.read_unlabelled_offers(spark, table_path(data_dir, "test_offers"))


def offer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change feed of labelled offer versions."""
    return inputs.read_feed(spark, table_path(data_dir, "offer_feed"))


def scored_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scores logged by the production ranker."""
    return inputs.read_scores(spark, table_path(data_dir, "scored_offers"))


def member_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Return the logged per-member scores of a trial ensemble and the score column names."""
    return inputs.read_member_scores(spark, table_path(data_dir, "member_scores"))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vocabulary used by the saved ensemble."""
    return inputs.read_vocabulary(spark, table_path(data_dir, "category_codes"))


def load_saved_ensemble(spark: SparkSession, data_dir: str) -> Ensemble:
    """Load the previously trained ensemble."""
    return Ensemble.load(spark, table_path(data_dir, "tree_nodes"))


def create_run_settings(
    spark: SparkSession, data_dir: str, job_name: str, saved_model: bool = False
) -> Settings:
    """Write a run's settings file to a new output directory, and load it the same way the CLI does.

    If ``saved_model`` is set, use the vocabulary and ensemble in ``data_dir``.
    """
    tables = {"labelled_offers": "train_offers", "unlabelled_offers": "test_offers"}
    if saved_model:
        tables |= {"vocabulary": "category_codes", "models": "tree_nodes"}
    output_dir = new_scratch_path(spark, job_name)
    paths = {setting: table_path(data_dir, table) for setting, table in tables.items()}
    return Settings.under(output_dir, **paths).save(
        spark, f"{output_dir}/settings.json"
    )


def fit_with_saved_codes(
    offers: DataFrame, data_dir: str, skew: SkewDetector | None = None
) -> FittedOffers:
    """Fit statistics on labelled offers, reusing the saved vocabulary in ``data_dir``."""
    settings = create_run_settings(
        offers.sparkSession, data_dir, "statistics", saved_model=True
    )
    return fit(offers, settings, keep_vocabulary=True, skew=skew)


def with_segment_arrays(offers: DataFrame) -> DataFrame:
    """Pack the 96 segment columns into one 8-element array per attribute, at the position of its first column."""
    array_exprs = {
        segment_columns(name)[
            0
        ]: f"{array_expr(segment_columns(name))} AS segments_{name}"
        for name in SEGMENT_ATTRIBUTES
    }
    drop_columns = set(segment_columns(*SEGMENT_ATTRIBUTES)) - set(array_exprs)
    return offers.selectExpr(
        *(
            array_exprs.get(name, quoted(name))
            for name in offers.columns
            if name not in drop_columns
        )
    )


def with_feature_arrays(vectors: FeatureVectors) -> DataFrame:
    """Select the keys and pack the features, sorted by name, into ``other_features`` and ``categorical_features``."""
    other_expr = vectors.filled_array(
        [name for name in vectors.names if name not in CATEGORICAL_COLUMNS]
    )
    categorical_expr = (
        f"CAST({vectors.filled_array(sorted(CATEGORICAL_COLUMNS))} AS ARRAY<INT>)"
    )
    return vectors.rows.selectExpr(
        *vectors.keys,
        f"{other_expr} AS other_features",
        f"{categorical_expr} AS categorical_features",
    )


def with_stored_feature_arrays(df: DataFrame) -> DataFrame:
    """Pack a stored feature table like ``with_feature_arrays``, leaving the stored values unchanged."""
    features = get_feature_names(df)
    keys = [name for name in df.columns if name not in features]
    other_expr = double_array_expr(
        name for name in features if name not in CATEGORICAL_COLUMNS
    )
    categorical_expr = array_expr(sorted(CATEGORICAL_COLUMNS))
    return df.selectExpr(
        *keys,
        f"{other_expr} AS other_features",
        f"{categorical_expr} AS categorical_features",
    )


def statistic_array_exprs(entity: Entity) -> list[str]:
    """Build expressions that slice ``entity.packed`` into one array of statistics per measure."""
    n_stats = len(STATISTICS)
    return [
        f"slice({entity.packed}, {index * n_stats + 1}, {n_stats}) AS {measure}_{entity.suffix}"
        for index, measure in enumerate(MEASURES)
    ]
