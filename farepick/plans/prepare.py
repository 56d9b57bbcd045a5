"""Preparation job (step 1): build the training table and fitted state from raw labelled offers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial
from typing import Generic, NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession

from farepick.operators.bookings import find_anchored_bookings
from farepick.operators.carriers import carrier_rates
from farepick.operators.entity_stats import entity_stats, search_counts
from farepick.operators.feature_table import (
    SCORING_CONTEXT,
    get_categorical_columns,
    build_scoring_features,
    training_features,
)
from farepick.operators.skew import SkewDetector
from farepick.operators.splitting import TRAIN_SHARE, Split, split_by_position
from farepick.operators.vectors import FeatureVectors
from farepick.operators.vocabulary import fit_vocabulary
from farepick.plans.settings import Settings
from farepick.schema import COMPANY, ID, LABEL, PROFILE, SEARCH_ID, Entity
from farepick.session import run_concurrently, configure_for_wide_rows
from farepick.sources.feature_files import load_features, save_features
from farepick.sources.files import write_json
from farepick.sources.fitted_state import LEGACY_OPTIONS_FILE, Encodings, FittedState
from farepick.sources.inputs import read_offers, read_vocabulary
from farepick.sources.outputs import save_table
from farepick.sources.workspace import materialize

VALIDATION_KEYS = (ID, SEARCH_ID, LABEL)

Side = TypeVar("Side", DataFrame, FeatureVectors)


class PreparedFeatures(NamedTuple, Generic[Side]):
    """Training and validation features. ``validation`` is None when there is no holdout."""

    training: Side
    validation: Side | None = None


@dataclass(frozen=True)
class FittedOffers:
    """Labelled offers with the bookings and saved encodings derived from them."""

    offers: DataFrame
    bookings: DataFrame
    encodings: Encodings
    settings: Settings
    skew: SkewDetector
    booking_skew: SkewDetector

    def training_features(self) -> FeatureVectors:
        """Build training features for the labelled offers."""
        return training_features(
            self.offers, self.bookings, self.encodings, self.skew, self.booking_skew
        )

    def state_for_scoring(self) -> FittedState:
        """Compute and save entity statistics over all bookings, and return the state needed for scoring.

        To avoid target leakage, these statistics must not be applied to the offers they were fitted on.
        """

        def save_stats(entity: Entity) -> DataFrame:
            stats = entity_stats(self.bookings, entity, self.booking_skew)
            return save_table(stats, f"{self.settings.statistics}/{entity.name}_stats")

        saved_stats = run_concurrently(
            self.offers.sparkSession,
            partial(save_stats, PROFILE),
            partial(save_stats, COMPANY),
        )
        return FittedState(*saved_stats, self.encodings)


def fit(
    offers: DataFrame,
    settings: Settings,
    keep_vocabulary: bool = False,
    skew: SkewDetector | None = None,
) -> FittedOffers:
    """Fit encodings on labelled offers and save them. Each table is read back from storage before use.

    With ``keep_vocabulary``, reuse the existing vocabulary. This is required when a saved model depends on its codes.
    """
    spark, skew = offers.sparkSession, skew or SkewDetector(offers)
    configure_for_wide_rows(spark)

    def load_or_fit_vocabulary() -> DataFrame:
        if keep_vocabulary:
            return read_vocabulary(spark, settings.vocabulary)
        return save_table(
            fit_vocabulary(offers, get_categorical_columns(offers)), settings.vocabulary
        )

    bookings, *encodings = run_concurrently(
        spark,
        lambda: materialize(find_anchored_bookings(offers, skew)),
        lambda: save_table(
            search_counts(offers), f"{settings.statistics}/search_counts"
        ),
        lambda: save_table(
            carrier_rates(offers), f"{settings.statistics}/carrier_rates"
        ),
        load_or_fit_vocabulary,
    )
    write_json(
        spark, f"{settings.statistics}/{LEGACY_OPTIONS_FILE}", asdict(settings.quirks)
    )
    return FittedOffers(
        offers,
        bookings,
        Encodings(*encodings, settings.quirks),
        settings,
        skew,
        SkewDetector(bookings),
    )


def _prepare_split_features(
    split: Split,
    settings: Settings,
    skew: SkewDetector,
    save_fn: Callable[[FeatureVectors, str], Side],
) -> PreparedFeatures[Side]:
    """Fit on the training set only, then pass the training and any validation features to ``save_fn``."""
    fitted = fit(split.train, settings, skew=skew)

    def prepare_training() -> Side:
        return save_fn(fitted.training_features(), settings.training_table)

    def fit_state_and_prepare_validation() -> Side | None:
        state = fitted.state_for_scoring()
        if split.validation is None:
            return None
        return save_fn(
            build_scoring_features(split.validation, state, VALIDATION_KEYS, skew),
            settings.validation_table,
        )

    return PreparedFeatures(
        *run_concurrently(
            split.train.sparkSession, prepare_training, fit_state_and_prepare_validation
        )
    )


def _split_offers(
    offers: DataFrame, cutoff: int | float, settings: Settings, skew: SkewDetector
) -> Split:
    return split_by_position(
        offers, cutoff, skew, whole_searches=not settings.quirks.split_by_row
    )


def prepare(
    spark: SparkSession, settings: Settings, holdout_cutoff: int | float | None = None
) -> PreparedFeatures[DataFrame]:
    """Build and save the fitted state and the feature tables, with one named column per feature.

    With ``holdout_cutoff`` (a row number or a fraction of rows), fit only on searches that start before the cutoff.
    """
    offers = read_offers(spark, settings.labelled_offers)
    skew = SkewDetector(offers)
    split = (
        Split(offers, None)
        if holdout_cutoff is None
        else _split_offers(offers, holdout_cutoff, settings, skew)
    )
    return _prepare_split_features(split, settings, skew, save_features)


def materialize_features(vectors: FeatureVectors) -> FeatureVectors:
    """Materialize features for this Spark application only, in the format that training reads fastest."""
    return vectors.with_columns(SCORING_CONTEXT).stashed()


def load_prepared(
    spark: SparkSession, settings: Settings, with_validation: bool
) -> PreparedFeatures[FeatureVectors]:
    """Load the feature tables saved by ``prepare``."""
    paths = (
        [settings.training_table, settings.validation_table]
        if with_validation
        else [settings.training_table]
    )
    return PreparedFeatures(*(load_features(spark, path) for path in paths))


def prepare_for_experiment(
    split: Split, settings: Settings, skew: SkewDetector
) -> PreparedFeatures[FeatureVectors]:
    """Combine ``prepare`` and ``load_prepared``, saving the fitted state without writing the wide feature tables."""
    return _prepare_split_features(split, settings, skew, lambda vectors, _: vectors)


def prepare_holdout(
    spark: SparkSession, settings: Settings, cutoff: int | float = TRAIN_SHARE
) -> PreparedFeatures[FeatureVectors]:
    """Split the labelled offers by row position in the export, then run ``prepare_for_experiment``."""
    offers = read_offers(spark, settings.labelled_offers)
    skew = SkewDetector(offers)
    return prepare_for_experiment(
        _split_offers(offers, cutoff, settings, skew), settings, skew
    )
