"""Scoring with the saved ensemble, re-ranking, and writing rankings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farepick.evaluation.comparisons import select_reranking_passes
from farepick.functions.sql import extend
from farepick.operators import reranking
from farepick.operators.cold_start import add_prior_search_counts, route_scores
from farepick.operators.ranking import rank_by_score, top_k
from farepick.operators.skew import SkewDetector
from farepick.plans.prepare import fit
from farepick.plans.rank import explain_ranking, rank, score_offers
from farepick.plans.settings import Settings
from farepick.queries.tables import (
    member_scores,
    create_run_settings,
    load_saved_ensemble,
    scored_offers,
    train_offers,
    load_test_offers,
)
from farepick.schema import (
    FIRST_CARRIER_COLUMNS,
    ID,
    LABEL,
    MISSING_TEXT,
    SCORE,
    SEARCH_ID,
)
from farepick.session import run_concurrently
from farepick.sources.fitted_state import load_state
from farepick.sources.outputs import save_ranking
from farepick.sources.sizes import with_join_hint
from farepick.sources.workspace import new_scratch_path


def prepare_saved_model_settings(spark: SparkSession, data_dir: str) -> Settings:
    """Fit and save the training statistics, and return settings that use the saved vocabulary and ensemble."""
    settings = create_run_settings(spark, data_dir, "rank", saved_model=True)
    fit(
        train_offers(spark, data_dir), settings, keep_vocabulary=True
    ).state_for_scoring()
    return settings


def ensemble_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test offers with each member of the saved ensemble and sum the scores."""
    settings = prepare_saved_model_settings(spark, data_dir)
    state = load_state(spark, settings.statistics, settings.vocabulary)
    scored = score_offers(
        load_test_offers(spark, data_dir), state, load_saved_ensemble(spark, data_dir)
    )
    return scored.select(ID, SEARCH_ID, "scores", SCORE)


def rank_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the test offers within each search using the saved ensemble, then write and return the ranking."""
    return rank(spark, prepare_saved_model_settings(spark, data_dir))


def rank_offers_diversified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank like ``rank_offers``, with diversity re-ranking so that fewer top offers share the same hour."""
    return rank(
        spark,
        replace(
            prepare_saved_model_settings(spark, data_dir),
            reranking=reranking.DIVERSITY_PASSES,
        ),
    )


def tune_then_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the re-ranking passes on the logged scores, save them in the settings, and rank with them."""
    settings, passes = run_concurrently(
        spark,
        lambda: prepare_saved_model_settings(spark, data_dir),
        lambda: select_reranking_passes(
            scored_offers(spark, data_dir), train_offers(spark, data_dir)
        ),
    )
    settings = replace(settings, reranking=tuple(passes)).save(
        spark, f"{settings.reports}/settings.json"
    )
    ranking = rank(spark, settings, keep_scores=True).drop(SEARCH_ID)
    pass_names = [
        f"{step.column}:{round(100 * step.strength)}:{step.hour_round}"
        for step in settings.reranking
    ]
    ranked = spark.read.parquet(f"{settings.reports}/scores").join(ranking, ID)
    return ranked.withColumn("passes", lit(pass_names).cast("array<string>"))


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each test offer's ensemble score into a base value and one Shapley value per feature."""
    return explain_ranking(spark, prepare_saved_model_settings(spark, data_dir))


def ranking_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the logged scores to ranks, write the ranking file, and return its contents."""
    return save_ranking(
        rank_by_score(scored_offers(spark, data_dir)),
        new_scratch_path(spark, "ranking"),
    )


def top_k_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-scoring offers per search."""
    return top_k(scored_offers(spark, data_dir)).select(
        SEARCH_ID, "score_rank", ID, SCORE, LABEL
    )


def cold_start_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the logged scores of even-numbered members for cold-start travellers and odd-numbered ones otherwise."""
    scored, member_columns = member_scores(spark, data_dir)
    with_counts = add_prior_search_counts(scored, train_offers(spark, data_dir))
    return route_scores(with_counts, member_columns).select(
        ID, SEARCH_ID, "ranker_count", SCORE
    )


def column_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalise offers whose logged score is below the maximum for the same search and carrier."""
    scored = scored_offers(spark, data_dir)
    carriers = train_offers(spark, data_dir).selectExpr(
        ID, f"{FIRST_CARRIER_COLUMNS[0]} AS carrier"
    )
    with_carrier = extend(
        scored.join(with_join_hint(carriers), ID, "left"),
        {"carrier": f"coalesce(carrier, '{MISSING_TEXT}')"},
    )
    penalised = reranking.apply_column_penalty(
        with_carrier, "carrier", reranking.CATEGORY_PENALTY, SkewDetector(scored)
    )
    return penalised.select(ID, SEARCH_ID, "carrier", "max_score_same_carrier", SCORE)


def hour_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalise logged scores below the search's maximum for the same departure hour, then the same arrival hour."""
    scored = scored_offers(spark, data_dir)
    with_hours = reranking.add_outbound_hours(scored, train_offers(spark, data_dir))
    hour_columns = dict(zip(("departure", "arrival"), reranking.OUTBOUND_HOURS))
    return reranking.apply_hour_penalty(
        with_hours, skew=SkewDetector(scored)
    ).selectExpr(
        ID,
        SEARCH_ID,
        *(f"{column} AS {name}_hour" for name, column in hour_columns.items()),
        *(
            f"max_score_same_{column}_rounded AS max_score_same_{name}"
            for name, column in hour_columns.items()
        ),
        SCORE,
    )
