"""Ranking job (step 3): rank raw unseen offers and write the ranking file, using only saved state and models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farepick.functions.sql import quoted
from farepick.learning.ensemble import Ensemble
from farepick.learning.explanations import explain
from farepick.operators.feature_table import build_scoring_features
from farepick.operators.offer_features import add_offer_features
from farepick.operators.ranking import rank_by_score
from farepick.operators.reranking import RerankPass, apply_rerank_passes
from farepick.operators.skew import SkewDetector
from farepick.plans.releases import live
from farepick.plans.settings import Settings
from farepick.plans.train import apply_ensemble
from farepick.schema import ID, SCORE, SEARCH_ID
from farepick.sources.fitted_state import FittedState, load_state
from farepick.sources.inputs import read_unlabelled_offers
from farepick.sources.outputs import save_ranking, save_table
from farepick.sources.sizes import with_join_hint
from farepick.sources.workspace import materialize


def score_offers(
    offers: DataFrame,
    state: FittedState,
    ensemble: Ensemble,
    skew: SkewDetector | None = None,
) -> DataFrame:
    """Score raw offers, returning the per-member ``scores`` and the combined ``pred_score``."""
    return apply_ensemble(build_scoring_features(offers, state, skew=skew), ensemble)


def load_live_version(
    spark: SparkSession, settings: Settings
) -> tuple[FittedState, Ensemble]:
    """Load the statistics, vocabulary and models of the live version."""
    version = live(spark, settings)
    return load_state(spark, version.statistics, version.vocabulary), Ensemble.load(
        spark, version.models
    )


def compute_final_scores(
    offers: DataFrame,
    state: FittedState,
    ensemble: Ensemble,
    passes: Sequence[RerankPass],
    skew: SkewDetector,
) -> DataFrame:
    """Score and re-rank raw offers. A pass can use the unencoded values of any raw column or per-offer feature."""
    scored_df = score_offers(offers, state, ensemble, skew).drop("scores")
    if missing_columns := sorted(
        {rerank_pass.column for rerank_pass in passes} - set(scored_df.columns)
    ):
        scored_df = scored_df.join(
            with_join_hint(
                add_offer_features(offers).select(ID, *map(quoted, missing_columns))
            ),
            ID,
        )
    if skew.has_hot_keys(SEARCH_ID):
        # Materialize to avoid recomputation: ranking an oversized search reads its scores several times.
        scored_df = materialize(scored_df)
    return (
        apply_rerank_passes(scored_df, passes, skew) if passes else scored_df
    ).select(ID, SEARCH_ID, SCORE)


def rank(
    spark: SparkSession,
    settings: Settings,
    single_file: bool = False,
    keep_scores: bool = False,
) -> DataFrame:
    """Rank the unlabelled offers, write the result and return it as read back from storage.

    With ``keep_scores``, also save the underlying scores as ``scores`` in the reports folder.
    """
    offers = read_unlabelled_offers(spark, settings.unlabelled_offers)
    skew = SkewDetector(offers)
    scored_df = compute_final_scores(
        offers, *load_live_version(spark, settings), settings.reranking, skew
    )
    if keep_scores:
        scored_df = save_table(scored_df, f"{settings.reports}/scores")
    return save_ranking(
        rank_by_score(scored_df, skew=skew), settings.ranking, single_file
    )


def explain_ranking(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return the feature contributions to each unlabelled offer's score, before any re-ranking."""
    state, ensemble = load_live_version(spark, settings)
    if ensemble.routes_newcomers:
        raise ValueError(
            "Only an ensemble whose members all count for every offer can be explained"
        )
    return explain(
        build_scoring_features(
            read_unlabelled_offers(spark, settings.unlabelled_offers), state
        ),
        ensemble.nodes,
    )
