"""Evaluation reports for logged scores and the saved ensemble."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farepick.evaluation import breakdowns, comparisons, metrics, model_checks
from farepick.functions.sql import extend, sum_columns
from farepick.learning import importance
from farepick.operators.feature_table import build_scoring_features
from farepick.operators.reranking import add_outbound_hours
from farepick.operators.skew import SkewDetector
from farepick.operators.splitting import split_by_position
from farepick.operators.vectors import FeatureVectors
from farepick.plans.prepare import VALIDATION_KEYS
from farepick.queries.tables import (
    fit_with_saved_codes,
    member_scores,
    load_saved_ensemble,
    scored_offers,
    train_offers,
)
from farepick.schema import SCORE
from farepick.sources.outputs import save_table
from farepick.sources.workspace import new_scratch_path


def _build_validation_features(spark: SparkSession, data_dir: str) -> FeatureVectors:
    """Build holdout features using training-split statistics and the saved ensemble's category codes."""
    offers = train_offers(spark, data_dir)
    skew = SkewDetector(offers)
    split = split_by_position(offers, skew=skew)
    state = fit_with_saved_codes(split.train, data_dir, skew).state_for_scoring()
    return build_scoring_features(split.validation, state, VALIDATION_KEYS, skew)


def hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the live ranker places the booked offer in its top three (HitRate@3)."""
    return metrics.hit_rate(scored_offers(spark, data_dir))


def hit_rate_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live ranker's hit rate with a 95% bootstrap confidence interval to distinguish gains from noise."""
    return metrics.bootstrap_hit_rate_interval(scored_offers(spark, data_dir))


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live ranker's NDCG@3, which rewards ranking the booked offer higher."""
    return metrics.ndcg(scored_offers(spark, data_dir))


def hit_rate_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HitRate@k for k from 1 to 20 and log the values at common cutoffs."""
    outcomes = metrics.compute_search_outcomes(
        scored_offers(spark, data_dir), metrics.CURVE_DEPTH
    )
    curve = save_table(
        breakdowns.hit_rate_curve(outcomes), new_scratch_path(spark, "curve")
    )
    breakdowns.log_curve_summary(curve)
    return curve


def group_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and quartiles of the offer count per evaluated search."""
    return breakdowns.search_size_quantiles(scored_offers(spark, data_dir))


def hit_rate_by_size_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit-rate curves for small, medium and large searches."""
    outcomes = metrics.compute_search_outcomes(
        scored_offers(spark, data_dir), metrics.CURVE_DEPTH
    )
    return breakdowns.hit_rate_by_size_band(outcomes)


def hit_rate_by_log_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate by search size in 50 log-spaced bins."""
    return breakdowns.hit_rate_by_log_bin(
        metrics.compute_search_outcomes(scored_offers(spark, data_dir))
    )


def hit_rate_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's hit rate alongside a cheapest-first baseline."""
    return breakdowns.hit_rate_by_company(
        scored_offers(spark, data_dir), train_offers(spark, data_dir)
    )


def hit_rate_by_history_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate by the traveller's number of prior bookings."""
    return breakdowns.hit_rate_by_history_depth(
        scored_offers(spark, data_dir), train_offers(spark, data_dir)
    )


def baseline_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rates for the heuristic baselines that a learned ranker should outperform."""
    return comparisons.baseline_hit_rates(train_offers(spark, data_dir))


def ensemble_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate of each trial ensemble member and of each cumulative sum of member scores."""
    return comparisons.member_hit_rates(*member_scores(spark, data_dir))


def greedy_member_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the trial ensemble's members by greedy forward selection to help find a smaller ensemble."""
    return comparisons.greedy_forward_selection(*member_scores(spark, data_dir))


def compare_rankers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the trial ensemble with the live ranker on the offers that both scored."""
    trial_scores, score_columns = member_scores(spark, data_dir)
    return comparisons.compare_rankers(
        scored_offers(spark, data_dir),
        extend(trial_scores, {SCORE: sum_columns(score_columns)}),
    )


def rerank_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live ranker's hit rate before and after re-ranking by hour."""
    scored = scored_offers(spark, data_dir)
    return comparisons.rerank_hit_rate(
        add_outbound_hours(scored, train_offers(spark, data_dir)), SkewDetector(scored)
    )


def penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate for twelve combinations of re-ranking penalty and hour bucket size."""
    scored = scored_offers(spark, data_dir)
    return comparisons.penalty_sweep(
        add_outbound_hours(scored, train_offers(spark, data_dir)),
        skew=SkewDetector(scored),
    )


def penalty_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate after a single re-ranking pass for each candidate hour, carrier or fare-rule column."""
    scored = scored_offers(spark, data_dir)
    scored_with_features = comparisons.join_penalty_candidates(
        scored, train_offers(spark, data_dir)
    )
    return comparisons.penalty_by_column(
        scored_with_features, skew=SkewDetector(scored)
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten features of the saved ensemble's first member by mean split gain."""
    return importance.top_features(load_saved_ensemble(spark, data_dir).nodes)


def feature_gain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved ensemble member's features by total split gain."""
    return importance.feature_gains(load_saved_ensemble(spark, data_dir).nodes)


def feature_family_knockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how ablating each feature family affects the saved ensemble's holdout hit rate."""
    validation = _build_validation_features(spark, data_dir)
    return model_checks.feature_family_ablation(
        validation, load_saved_ensemble(spark, data_dir).nodes
    )


def ndcg_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved member's holdout NDCG@3 by boosting round to help choose the number of trees."""
    validation = _build_validation_features(spark, data_dir)
    return model_checks.learning_curves(
        validation, load_saved_ensemble(spark, data_dir).nodes
    )
