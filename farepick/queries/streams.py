"""Streaming jobs that run until all available input files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farepick.queries.ranking import prepare_saved_model_settings
from farepick.queries.tables import table_path, train_offers
from farepick.sources.workspace import new_scratch_path
from farepick.streaming.offers import (
    CarrierRateStream,
    OfferFeatureStream,
    ProfileStatsStream,
)
from farepick.streaming.ranking import RankingStream
from farepick.streaming.scores import DailyHitRateStream, ShortlistStream


def stream_offer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the offer feed and write offer-level features, deduplicated by delivery."""
    return OfferFeatureStream(spark, new_scratch_path(spark, "stream")).catch_up(
        table_path(data_dir, "offer_feed")
    )


def stream_profile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each traveller's search count and booking statistics from the offer feed."""
    return ProfileStatsStream(spark, new_scratch_path(spark, "stream")).catch_up(
        table_path(data_dir, "offer_feed")
    )


def stream_carrier_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update carrier booking rates as labelled offers arrive."""
    return CarrierRateStream(spark, new_scratch_path(spark, "stream")).catch_up(
        table_path(data_dir, "train_offers")
    )


def stream_top_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the top three offers per search as scores arrive."""
    return ShortlistStream(spark, new_scratch_path(spark, "stream")).catch_up(
        table_path(data_dir, "scored_offers")
    )


def stream_daily_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the production ranker's hit rate per request day as scores arrive."""
    job = DailyHitRateStream(
        spark, new_scratch_path(spark, "stream"), train_offers(spark, data_dir)
    )
    return job.catch_up(table_path(data_dir, "scored_offers"))


def stream_rank_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the test offers as their files arrive, using the saved statistics, vocabulary and ensemble."""
    settings = prepare_saved_model_settings(spark, data_dir)
    return RankingStream(spark, new_scratch_path(spark, "stream"), settings).catch_up(
        settings.unlabelled_offers
    )
