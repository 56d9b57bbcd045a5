"""Streaming jobs that compute features, carrier rates and traveller statistics from labelled offers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farepick.functions.sql import aggregate
from farepick.operators.carriers import carrier_rates
from farepick.operators.feed import newer_versions
from farepick.operators.offer_features import (
    OFFER_FEATURES,
    add_fare_features,
    add_offer_features,
    add_time_features,
)
from farepick.schema import (
    ID,
    LABEL,
    LABELLED_OFFERS_SCHEMA,
    OFFER_FEED_SCHEMA,
    PROFILE,
    SEARCH_ID,
)
from farepick.sources.sizes import KeySet, with_join_hint
from farepick.sources.workspace import materialize
from farepick.streaming.job import StreamJob


class _StatefulStream(StreamJob):
    """A job that uses Spark's state store and upserts the new or changed rows of each micro-batch."""

    table_name: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._rows = self._table(self.table_name, self.keys)

    def result(self) -> DataFrame | None:
        return self._rows.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._rows.version == batch_id:
            # A replayed batch is already stored, but must still be consumed for Spark to update its state store.
            batch_df.write.format("noop").mode("append").save()
        self._rows.upsert(batch_df, version=batch_id)


class OfferFeatureStream(_StatefulStream):
    """Appends offer-level features to a table, deduplicated by delivery ID.

    Duplicates can arrive at any time, so past delivery IDs are retained indefinitely on disk in RocksDB.
    """

    arrivals, table_name, keys = OFFER_FEED_SCHEMA, "features", ()

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        features_df = add_offer_features(stream_df).select(
            "delivery_id", "sent_at", ID, SEARCH_ID, LABEL, *OFFER_FEATURES
        )
        return features_df.mapInArrow(
            _deduplicate_within_partition, features_df.schema
        ).dropDuplicates(["delivery_id"])


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch. Streaming deduplication has no map-side step, so a hot key would overload a task."""
    for batch in batches:
        yield batch.take(
            np.unique(batch.column("delivery_id").to_numpy(), return_index=True)[1]
        )


class CarrierRateStream(_StatefulStream):
    """Maintains carrier booking rates by upserting the updated rows of a streaming aggregation."""

    arrivals, table_name, keys = (
        LABELLED_OFFERS_SCHEMA,
        "carrier_rates",
        ("leg", "carrier"),
    )

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return carrier_rates(stream_df)


class ProfileStatsStream(StreamJob):
    """Maintains each traveller's search count and booking statistics, handling late bookings and cancellations.

    A new version of an offer supersedes the old one, which may belong to another traveller. The job therefore stores
    the required columns of each current offer and recomputes statistics for the travellers a micro-batch affects.
    Offers are stored twice, keyed by offer and by traveller, so both lookups can skip data unrelated to the batch.
    """

    arrivals = OFFER_FEED_SCHEMA
    measures = ("legs0_departureAt_hour", "baggage_total")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._offers = self._table("offers", [ID])
        self._by_traveller = self._table("offers_by_traveller", [PROFILE.key, ID])
        self._profiles = self._table("profiles", [PROFILE.key])

    def result(self) -> DataFrame | None:
        return self._profiles.read()

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        features_df = add_fare_features(add_time_features(stream_df))
        return features_df.select(
            "delivery_id", ID, SEARCH_ID, LABEL, PROFILE.key, *self.measures
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = self._offers.read(
            before=batch_id, only=KeySet(batch_df.select(ID))
        )
        self._offers.upsert(newer_versions(batch_df, previous_df), version=batch_id)
        is_indexed = self._by_traveller.read(before=batch_id) is not None
        upserted_df = (
            self._offers.written_in(batch_id) if is_indexed else self._offers.read()
        )
        replaced_df = (
            upserted_df.limit(0)
            if previous_df is None
            else previous_df.join(with_join_hint(upserted_df), ID, "left_semi")
        )
        upserted_df, replaced_df = (
            df.dropna(subset=PROFILE.key) for df in (upserted_df, replaced_df)
        )
        self._by_traveller.upsert(upserted_df, stale=replaced_df, version=batch_id)
        affected_keys_df = materialize(
            upserted_df.unionByName(replaced_df).select(PROFILE.key).distinct()
        )

        agg_exprs = {
            "ranker_count": f"count(DISTINCT {SEARCH_ID})",
            "n_bookings": f"count_if({LABEL} = 1)",
        }
        for measure in self.measures:
            agg_exprs[PROFILE.feature(measure, "mean")] = (
                f"avg(IF({LABEL} = 1, {measure}, NULL))"
            )
            agg_exprs[PROFILE.feature(measure, "std")] = (
                f"stddev_samp(IF({LABEL} = 1, {measure}, NULL))"
            )
        profile_offers_df = self._by_traveller.read(only=KeySet(affected_keys_df))
        self._profiles.upsert(
            aggregate(profile_offers_df, [PROFILE.key], agg_exprs),
            stale=affected_keys_df,
            version=batch_id,
        )
