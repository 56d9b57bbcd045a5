"""Incremental updates to the stored offers, vocabulary, statistics and history as feed deliveries arrive.

Every job writes only what changed and is idempotent: rerunning it with the same deliveries has no effect.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from farepick.functions.sql import aggregate
from farepick.operators.bookings import BOOKING_INPUT_COLUMNS, find_anchored_bookings
from farepick.operators.carriers import carrier_rates
from farepick.operators.entity_stats import entity_stats, search_counts
from farepick.operators.feed import (
    as_initial_versions,
    newer_versions,
    with_merge_action,
)
from farepick.operators.history import compute_booking_history, fill_missing_history
from farepick.operators.ordering import ensure_sorted_runs
from farepick.operators.skew import SkewDetector
from farepick.operators.vocabulary import build_new_vocabulary_entries
from farepick.plans import releases
from farepick.plans.settings import Settings
from farepick.schema import ENTITIES, ID, SEARCH_ID, Entity
from farepick.session import run_concurrently
from farepick.sources.files import write_json
from farepick.sources.fitted_state import LEGACY_OPTIONS_FILE
from farepick.sources.inputs import (
    validate_schema,
    read_feed,
    read_offers,
    read_vocabulary,
)
from farepick.sources.keyed_table import KeyedTable
from farepick.sources.outputs import save_table
from farepick.sources.sizes import KeySet
from farepick.sources.workspace import materialize


class OfferTable:
    """The latest version of each labelled offer, with its ``delivery_id`` and ``merge_action``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, [ID])

    def start(self, offers: DataFrame) -> None:
        """Initialize the table with the exported offers. No-op if already initialized."""
        self.table.upsert(
            as_initial_versions(ensure_sorted_runs(offers, ID)),
            version=0,
            is_ordered=True,
        )

    def changes_in(self, feed: DataFrame) -> DataFrame:
        """Validate the feed against the table schema and return the records that are newer than the stored data."""
        existing_df = self.table.read(only=KeySet(feed.select(ID)))
        validate_schema(
            feed.schema, existing_df.drop("merge_action").schema, "offer feed"
        )
        return with_merge_action(
            newer_versions(feed, existing_df, keep=["merge_action"])
        ).select(*existing_df.columns)

    def merge(self, feed: DataFrame) -> None:
        """Upsert offers from the feed. An older version never overwrites a newer one."""
        self.table.upsert(self.changes_in(feed))


class VocabularyTable:
    """An append-only vocabulary, so the codes that saved models were trained with stay valid."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["column_name", "category"])

    def start(self, vocabulary: DataFrame) -> None:
        """Initialize the table with a copy of ``vocabulary``. No-op if already initialized."""
        self.table.upsert(vocabulary, version=0)

    def extend(self, offers: DataFrame) -> None:
        """Append the categories in ``offers`` that are not yet in the vocabulary."""
        self.table.upsert(build_new_vocabulary_entries(self.table.read(), offers))


class BookingChange(NamedTuple):
    """The changes that a batch of deliveries makes to the bookings.

    ``searches`` holds the affected searches and ``offers`` their current offers. ``edited`` holds their bookings
    from both before and after the change. ``bookings`` is the full table after the change.
    """

    searches: DataFrame
    offers: DataFrame
    edited: DataFrame
    bookings: DataFrame
    skew: SkewDetector


class BookingSummary(ABC):
    """Base class for persisted tables derived from the bookings for one entity type."""

    def __init__(self, table: KeyedTable, entity: Entity):
        self.table, self.entity = table, entity

    @abstractmethod
    def all_rows(self, offers: DataFrame, bookings: DataFrame) -> DataFrame:
        """Compute the full summary."""

    @abstractmethod
    def repairs(self, change: BookingChange) -> tuple[DataFrame, DataFrame]:
        """Return the rows to upsert for ``change``, and the stale keys to delete unless they are also upserted."""


class StatsTable(BookingSummary):
    """Statistics over all bookings for each non-null entity key."""

    def __init__(self, spark: SparkSession, path: str, entity: Entity):
        super().__init__(KeyedTable(spark, path, [entity.key]), entity)

    def all_rows(self, offers: DataFrame, bookings: DataFrame) -> DataFrame:
        return entity_stats(bookings.dropna(subset=self.entity.key), self.entity)

    def repairs(self, change: BookingChange) -> tuple[DataFrame, DataFrame]:
        """Recompute statistics for entities with an old or new booking in an affected search.

        Entities with no remaining bookings are marked for deletion.
        """
        key = self.entity.key
        affected_keys = change.edited.select(key).dropna().distinct()
        bookings = change.skew.join(change.bookings, affected_keys, key, "left_semi")
        return entity_stats(bookings, self.entity, change.skew), affected_keys


class HistoryTable(BookingSummary):
    """The point-in-time booking history for every search."""

    def __init__(self, spark: SparkSession, path: str, entity: Entity):
        super().__init__(KeyedTable(spark, path, [SEARCH_ID]), entity)

    def all_rows(self, offers: DataFrame, bookings: DataFrame) -> DataFrame:
        return fill_missing_history(
            compute_booking_history(bookings, self.entity), offers, self.entity
        )

    def repairs(self, change: BookingChange) -> tuple[DataFrame, DataFrame]:
        """Recompute history for the affected searches and each entity's searches after its earliest changed booking."""
        key = self.entity.key
        earliest_changes = aggregate(
            change.edited, [key], {"edited_from": "min(requestDate)"}
        ).dropna()
        bookings = materialize(
            change.skew.join(change.bookings, earliest_changes, key, "inner")
        )
        later_bookings = bookings.filter(
            f"{ID} = anchor.{ID} AND requestDate > edited_from"
        )
        stale_searches = later_bookings.select(SEARCH_ID).unionByName(
            change.offers.select(SEARCH_ID)
        )
        history = compute_booking_history(bookings, self.entity, change.skew)
        return (
            fill_missing_history(history, stale_searches, self.entity),
            change.searches,
        )


class BookingLedger:
    """Stores the bookings from ``exported_offers`` and later deliveries, and keeps ``summaries`` up to date.

    The export is read in place; only delivered offers are copied. Deliveries are written first, then summaries and
    finally bookings, all with the same version number. An interrupted run therefore leaves a version mismatch, and
    the next run completes the pending update before processing new deliveries.
    """

    def __init__(
        self,
        exported_offers: DataFrame,
        folder: str,
        summaries: Sequence[BookingSummary],
    ):
        self._spark = exported_offers.sparkSession
        self._summaries = summaries
        self._exported = exported_offers.selectExpr(
            *(name for name in BOOKING_INPUT_COLUMNS if name in exported_offers.columns)
        )
        self._deliveries = KeyedTable(self._spark, f"{folder}/deliveries", [ID])
        self._bookings = KeyedTable(self._spark, f"{folder}/bookings", [ID])

    def start(self) -> None:
        """Run the initial load of the export's bookings and their summaries, skipping tables that already exist."""
        if self._bookings.version is None:
            self._bookings.upsert(find_anchored_bookings(self._exported))
        version = self._bookings.version
        bookings = self._bookings.read()
        offers = self._with_versions(
            self._exported, self._deliveries.read(before=version + 1)
        )

        def initialize_summary(summary: BookingSummary) -> None:
            if summary.table.version is None:
                summary.table.upsert(
                    summary.all_rows(offers, bookings), version=version
                )

        run_concurrently(
            self._spark,
            *(partial(initialize_summary, summary) for summary in self._summaries),
        )

    def apply(self, feed: DataFrame) -> None:
        """Apply the feed to the deliveries, summaries and bookings, recomputing bookings only for affected searches."""
        self._catch_up()
        existing_df = self._deliveries.read(only=KeySet(feed.select(ID)))
        updates = newer_versions(feed, existing_df).selectExpr(
            "delivery_id", *self._exported.columns
        )
        self._deliveries.upsert(updates, version=self._bookings.version + 1)
        self._catch_up()

    def _catch_up(self) -> None:
        """Propagate the latest stored deliveries to the summaries and bookings. No-op if already applied."""
        version = self._bookings.version + 1
        if self._deliveries.version != version:
            return
        changes = self._deliveries.written_in(version)
        bookings = self._bookings.read()
        if changes.isEmpty():
            self._bookings.upsert(bookings.limit(0), version=version)
            return
        offers = self._with_versions(
            self._exported, self._deliveries.read(before=version)
        )
        # A correction can move an offer to another search, which affects both the old and the new search.
        replaced_offers = KeySet(changes.select(ID)).rows_in(offers)
        searches = materialize(
            changes.select(SEARCH_ID)
            .unionByName(replaced_offers.select(SEARCH_ID))
            .distinct()
        )
        affected_offers = materialize(
            self._with_versions(KeySet(searches).rows_in(offers), changes)
        )

        skew = SkewDetector(bookings)
        old_bookings = materialize(
            skew.join(bookings, searches, SEARCH_ID, "left_semi")
        )
        new_bookings = materialize(find_anchored_bookings(affected_offers))
        merged_bookings = skew.join(
            bookings, searches, SEARCH_ID, "left_anti"
        ).unionByName(new_bookings)
        change = BookingChange(
            searches,
            affected_offers,
            old_bookings.unionByName(new_bookings),
            merged_bookings,
            SkewDetector(bookings.unionByName(new_bookings)),
        )

        def update_summary(summary: BookingSummary) -> None:
            updates, stale_keys = summary.repairs(change)
            summary.table.upsert(materialize(updates), stale_keys, version)

        run_concurrently(
            self._spark,
            *(partial(update_summary, summary) for summary in self._summaries),
        )
        self._bookings.upsert(new_bookings, stale=old_bookings, version=version)

    @staticmethod
    def _with_versions(offers: DataFrame, updates: DataFrame | None) -> DataFrame:
        if updates is None:
            return offers
        return (
            KeySet(updates.select(ID))
            .rows_not_in(offers)
            .unionByName(updates.drop("delivery_id"))
        )


def apply_feed(
    spark: SparkSession,
    settings: Settings,
    feed_path: str,
    folder: str,
    publish: bool = False,
) -> None:
    """Apply the feed to all tables under ``folder``. The first run initializes them from the inputs in ``settings``.

    With ``publish``, also release the updated statistics and vocabulary as a single live version. Saved models stay
    valid because existing category codes never change.
    """
    exported_offers = read_offers(spark, settings.labelled_offers)
    feed = read_feed(spark, feed_path)
    offers = OfferTable(spark, f"{folder}/offers")
    vocabulary = VocabularyTable(spark, f"{folder}/vocabulary")
    stats_tables = [
        StatsTable(spark, f"{folder}/{entity.name}_stats", entity)
        for entity in ENTITIES
    ]
    history_tables = [
        HistoryTable(spark, f"{folder}/{entity.name}_history", entity)
        for entity in ENTITIES
    ]
    ledger = BookingLedger(
        exported_offers, f"{folder}/ledger", [*stats_tables, *history_tables]
    )

    offers.start(exported_offers)
    offers.merge(feed)
    vocabulary.start(read_vocabulary(spark, releases.live(spark, settings).vocabulary))
    vocabulary.extend(feed)
    ledger.start()
    ledger.apply(feed)

    if publish:
        _publish_version(
            settings, offers.table.read(), stats_tables, vocabulary.table.read()
        )


def _publish_version(
    settings: Settings,
    offers: DataFrame,
    stats_tables: Sequence[StatsTable],
    vocabulary: DataFrame,
) -> None:
    spark = offers.sparkSession
    live_version = releases.live(spark, settings)
    new_version = releases.new_version(settings)
    if (
        not read_vocabulary(spark, live_version.vocabulary)
        .join(vocabulary, vocabulary.columns, "left_anti")
        .isEmpty()
    ):
        raise ValueError(
            "The live models use other codes than these tables started from; use a new folder"
        )
    tables = {
        "search_counts": search_counts(offers),
        "carrier_rates": carrier_rates(offers),
    }
    tables |= {
        f"{stats.entity.name}_stats": stats.table.read() for stats in stats_tables
    }
    for name, table in tables.items():
        save_table(table, f"{new_version.statistics}/{name}")
    save_table(vocabulary, new_version.vocabulary)
    write_json(
        spark,
        f"{new_version.statistics}/{LEGACY_OPTIONS_FILE}",
        asdict(settings.quirks),
    )
    releases.publish(spark, settings, replace(new_version, models=live_version.models))
