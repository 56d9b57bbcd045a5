"""Training job (step 2): train rankers on the prepared feature tables and save them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from farepick.evaluation.comparisons import member_hit_rates
from farepick.evaluation.metrics import hit_rate
from farepick.learning.boosting import train_rankers
from farepick.learning.chunks import ChunkedOffers
from farepick.learning.ensemble import Ensemble
from farepick.learning.params import (
    ENSEMBLE_MEMBERS,
    FULL,
    LEAFWISE_CAP,
    LEAFWISE_RANKER,
    NDCG_RANKER,
    PAIRWISE_RANKER,
    Budget,
    RankerParams,
)
from farepick.learning.scoring import score_members
from farepick.learning.training_data import (
    SamplingConfig,
    pack_training_data,
    thin_each,
)
from farepick.learning.tuning import trial_params
from farepick.operators.cold_start import route_scores
from farepick.operators.feature_table import (
    SCORING_CONTEXT,
    get_profile_history_features,
)
from farepick.operators.missing import MIN_MISSING_SHARE
from farepick.operators.vectors import FeatureVectors
from farepick.plans.prepare import PreparedFeatures, load_prepared, materialize_features
from farepick.plans.releases import publish
from farepick.plans.settings import BEST_TRIAL, Settings
from farepick.session import run_concurrently
from farepick.sources.outputs import save_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingRecipe:
    """Defines which rankers to train, how to sample the training table and how to combine their scores."""

    members: tuple[RankerParams, ...]
    sampling: SamplingConfig = SamplingConfig()
    routes_newcomers: bool = False


_COLD_START_RANKER = replace(
    PAIRWISE_RANKER, hidden_features=tuple(get_profile_history_features())
)
_MISSING_VALUE_SAMPLING = SamplingConfig(missing_share=MIN_MISSING_SHARE)

RECIPES = {
    "ensemble": TrainingRecipe(ENSEMBLE_MEMBERS, _MISSING_VALUE_SAMPLING),
    "pairwise": TrainingRecipe((PAIRWISE_RANKER,)),
    "ndcg": TrainingRecipe((NDCG_RANKER,)),
    "leafwise": TrainingRecipe((LEAFWISE_RANKER,), SamplingConfig(cap=LEAFWISE_CAP)),
    "cold-start": TrainingRecipe(
        (_COLD_START_RANKER, PAIRWISE_RANKER), routes_newcomers=True
    ),
}


class TrainingResult(NamedTuple):
    """The ensemble reloaded from storage, and its saved validation scores if there is a validation set."""

    ensemble: Ensemble
    validation_scores: DataFrame | None = None


def apply_ensemble(vectors: FeatureVectors, ensemble: Ensemble) -> DataFrame:
    """Score offers, keeping their keys and the features needed for cold-start routing and re-ranking."""
    if missing_features := {
        name for member in ensemble.members for name in member["features"]
    } - set(vectors.types):
        logger.warning(
            "The rankers were trained with features that these offers lack: %s",
            ", ".join(sorted(missing_features)),
        )
    scored_df = score_members(vectors.with_columns(SCORING_CONTEXT), ensemble.nodes)
    return (
        route_scores(scored_df, ensemble.member_scores)
        if ensemble.routes_newcomers
        else scored_df
    )


def train(
    spark: SparkSession,
    settings: Settings,
    recipes: Sequence[TrainingRecipe] | None = None,
    budget: Budget = FULL,
    validate: bool = False,
) -> TrainingResult:
    """Run ``train_ensemble`` on the saved training table and publish the result as the live version.

    With ``validate``, also evaluate on the saved validation table. Without ``recipes``, train the saved tuning trial
    selected in ``settings``, or the default ensemble if none is selected.
    """
    trial = (
        _load_trial(spark, settings)
        if recipes is None and settings.trial is not None
        else None
    )
    if trial:
        recipes = [TrainingRecipe((trial_params(trial),), _MISSING_VALUE_SAMPLING)]
        budget = budget.only_fewer_trees()
    result = train_ensemble(
        load_prepared(spark, settings, validate),
        settings,
        recipes or [RECIPES["ensemble"]],
        budget,
    )
    if trial and validate:
        trial_columns = {
            "trial_no": lit(trial.trial_no),
            "trial_hit_rate": lit(trial.hit_rate).cast("double"),
        }
        report = save_table(
            hit_rate(result.validation_scores).withColumns(trial_columns),
            f"{settings.reports}/tuned",
        )
        logger.info("The ranker beside its trial: %s", report.first().asDict())
    publish(spark, settings, settings)
    return result


def _load_trial(spark: SparkSession, settings: Settings) -> Row:
    trial_filter = (
        col("is_best")
        if settings.trial == BEST_TRIAL
        else col("trial_no") == int(settings.trial)
    )
    trial = (
        spark.read.parquet(f"{settings.reports}/trials").filter(trial_filter).first()
    )
    if trial is None:
        raise ValueError(f"{settings.reports}/trials has no trial {settings.trial}")
    return trial


def train_ensemble(
    prepared: PreparedFeatures[FeatureVectors],
    settings: Settings,
    recipes: Sequence[TrainingRecipe],
    budget: Budget = FULL,
) -> TrainingResult:
    """Train the rankers of all recipes and save them as one ensemble. An interrupted run resumes from its last tree.

    If there is a validation set, score it with the reloaded ensemble and report each member's hit rate.
    """
    spark = prepared.training.rows.sparkSession
    downsample = partial(
        thin_each, prepared.training, [recipe.sampling for recipe in recipes]
    )
    validation, samples = run_concurrently(
        spark,
        lambda: prepared.validation and materialize_features(prepared.validation),
        downsample,
    )

    def train_recipe(recipe: TrainingRecipe, sample: ChunkedOffers) -> Ensemble:
        training_data = pack_training_data(
            sample, validation, recipe.sampling, budget.max_bins, len(recipe.members)
        )
        members = [budget.fit(params) for params in recipe.members]
        ensemble = train_rankers(
            training_data,
            members,
            budget.log_every,
            folder=f"{settings.models}/journal",
        )
        return replace(ensemble, routes_newcomers=recipe.routes_newcomers)

    recipe_ensembles = run_concurrently(
        spark, *(partial(train_recipe, *pair) for pair in zip(recipes, samples))
    )
    ensemble = reduce(Ensemble.joined_by, recipe_ensembles).save(settings.models)
    if validation is None:
        return TrainingResult(ensemble)
    scores = save_table(
        apply_ensemble(validation, ensemble), f"{settings.reports}/validation_scores"
    )
    hit_rates = save_table(
        member_hit_rates(scores, ensemble.member_scores),
        f"{settings.reports}/member_hit_rates",
    )
    for member_no, _, individual_rate, cumulative_rate in sorted(hit_rates.collect()):
        logger.info(
            "Member %d: hit rate %s alone, %s with the members before it",
            member_no,
            individual_rate,
            cumulative_rate,
        )
    return TrainingResult(ensemble, scores)
