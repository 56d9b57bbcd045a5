"""Streaming job that ranks unlabelled offers as their files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farepick.functions.sql import extend
from farepick.operators.ranking import rank_by_score
from farepick.operators.skew import SkewDetector
from farepick.plans.rank import compute_final_scores, load_live_version
from farepick.plans.settings import Settings
from farepick.schema import (
    ID,
    LABEL,
    LABELLED_OFFERS_SCHEMA,
    SEARCH_ID,
    UNLABELLED_OFFERS_SCHEMA,
)
from farepick.sources.files import exists
from farepick.sources.inputs import list_files, read_unlabelled_offers
from farepick.sources.sizes import KeySet
from farepick.sources.workspace import materialize
from farepick.streaming.job import StreamJob


class RankingStream(StreamJob):
    """Maintains offer ranks using the model version that is live under ``settings`` when the job is created.

    An offer's features depend on all offers in its search, so the job stores incoming offers and re-ranks the entire
    search whenever a micro-batch adds to it. The vocabulary and tree models are broadcast once for all batches.
    """

    arrivals = UNLABELLED_OFFERS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, settings: Settings):
        super().__init__(spark, folder)
        self._settings, (self._state, self._ensemble) = settings, load_live_version(
            spark, settings
        )
        self._offers = self._table("offers", [SEARCH_ID, ID])
        self._ranks = self._table("ranks", [ID])

    def result(self) -> DataFrame | None:
        return self._ranks.read()

    def _further_columns(self, source_path: str) -> StructType:
        """Return the extra feature columns found in the labelled offers and the existing source files."""
        fields = {}
        for path in (self._settings.labelled_offers, source_path):
            if exists(self.spark, path) and list_files(self.spark, path)[0]:
                fields |= {
                    field.name: field
                    for field in read_unlabelled_offers(self.spark, path).schema
                }
        return StructType(
            [
                field
                for name, field in fields.items()
                if name not in LABELLED_OFFERS_SCHEMA.names
            ]
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._offers.upsert(batch_df, version=batch_id)
        offers_df = self._offers.written_in(batch_id)
        if batch_id > 0:
            offers_df = materialize(
                self._offers.read(only=KeySet(offers_df.select(SEARCH_ID)))
            )
        offers_df, skew_detector = extend(offers_df, {LABEL: "0L"}), SkewDetector(
            offers_df
        )
        scored_df = compute_final_scores(
            offers_df,
            self._state,
            self._ensemble,
            self._settings.reranking,
            skew_detector,
        )
        self._ranks.upsert(
            rank_by_score(scored_df, skew=skew_detector), version=batch_id
        )
