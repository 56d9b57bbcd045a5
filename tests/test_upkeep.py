"""Test that incremental updates match a full recompute regardless of feed batching, order, duplicates or interruptions."""

from __future__ import annotations

import random

import pytest

from farepick.operators.bookings import find_anchored_bookings
from farepick.operators.entity_stats import entity_stats
from farepick.operators.history import compute_booking_history, fill_missing_history
from farepick.plans.upkeep import (
    BookingLedger,
    HistoryTable,
    OfferTable,
    StatsTable,
    VocabularyTable,
)
from farepick.schema import (
    LABELLED_OFFERS_SCHEMA,
    OFFER_FEED_SCHEMA,
    PROFILE,
    VOCABULARY_SCHEMA,
)
from farepick.sources.inputs import SchemaError
from farepick.sources.keyed_table import KeyedTable
from tests.comparing import assert_same_rows
from tests.rows import day, make_df, random_offers, values

SINGLE_OFFER_BOOKING = {
    "Id": 500,
    "ranker_id": "lone",
    "selected": 1,
    "profileId": 99,
    "requestDate": day(1),
}
EXPORTED_OFFERS = [*random_offers(seed=2, n_searches=30), SINGLE_OFFER_BOOKING]


def make_deliveries() -> list[dict]:
    """Build feed records: new searches, corrections, and an update that empties a search and removes a profile's only booking."""
    rng = random.Random(3)
    corrections = [
        row | {"selected": 1 - row["selected"]}
        for row in rng.sample(EXPORTED_OFFERS[:-1], 6)
    ]
    corrections += [
        row | {"totalPrice": 1.0, "profileId": 2} for row in corrections[:3]
    ]
    records = [*random_offers(seed=4, n_searches=8, first_id=1_000), *corrections]
    records.append(
        SINGLE_OFFER_BOOKING
        | {"ranker_id": EXPORTED_OFFERS[0]["ranker_id"], "selected": 0}
    )
    return [
        row | {"delivery_id": delivery_id} for delivery_id, row in enumerate(records)
    ]


def expected_merged_offers() -> list[dict]:
    return list(
        {row["Id"]: row for row in EXPORTED_OFFERS + make_deliveries()}.values()
    )


def make_feed_batches(spark) -> list:
    """Split the feed into two overlapping batches, with the newer batch first."""
    return [
        make_df(spark, rows, OFFER_FEED_SCHEMA)
        for rows in (make_deliveries()[-4:] * 2, make_deliveries()[:-3])
    ]


def test_offer_table_merges_out_of_order_batches(spark, tmp_path):
    offers = OfferTable(spark, str(tmp_path))
    offers.start(make_df(spark, EXPORTED_OFFERS))
    for batch in make_feed_batches(spark):
        offers.merge(batch)
    offers.start(make_df(spark, []))

    merged_df = offers.table.read()
    assert_same_rows(
        merged_df.select(*LABELLED_OFFERS_SCHEMA.names),
        make_df(spark, expected_merged_offers()),
    )
    delivered_ids = {row["Id"] for row in make_deliveries()}
    for offer_id, action in values(merged_df, "Id", "merge_action"):
        assert action == (
            "kept"
            if offer_id not in delivered_ids
            else "inserted" if offer_id >= 1_000 else "updated"
        )
    assert offers.changes_in(
        make_df(spark, make_deliveries(), OFFER_FEED_SCHEMA)
    ).isEmpty()
    with pytest.raises(SchemaError, match="taxes"):
        offers.merge(make_feed_batches(spark)[0].drop("taxes"))


def test_incremental_aggregates_match_full_recompute_after_interruption(
    spark, tmp_path, monkeypatch
):
    stats = StatsTable(spark, str(tmp_path / "stats"), PROFILE)
    history = HistoryTable(spark, str(tmp_path / "history"), PROFILE)
    ledger = BookingLedger(
        make_df(spark, EXPORTED_OFFERS), str(tmp_path), [stats, history]
    )
    ledger.start()
    newer_batch, older_batch = make_feed_batches(spark)
    original_upsert = KeyedTable.upsert

    def fail_before_final_write(table, *args, **kwargs):
        if table.path.endswith("bookings"):
            raise InterruptedError
        original_upsert(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_before_final_write)
        ledger.apply(newer_batch)
    ledger.apply(older_batch)
    version = stats.table.version
    ledger.apply(make_df(spark, make_deliveries(), OFFER_FEED_SCHEMA))
    assert stats.table.version == version

    offers = make_df(spark, expected_merged_offers())
    bookings = find_anchored_bookings(offers)
    assert_same_rows(
        stats.table.read(),
        entity_stats(bookings, PROFILE).filter("profileId IS NOT NULL"),
    )
    assert_same_rows(
        history.table.read(),
        fill_missing_history(
            compute_booking_history(bookings, PROFILE), offers, PROFILE
        ),
    )
    assert history.table.written_in(version).count() < history.table.read().count()


def test_vocabulary_extend_is_idempotent(spark, tmp_path):
    vocabulary = VocabularyTable(spark, str(tmp_path))
    vocabulary.start(
        make_df(
            spark,
            [{"column_name": "companyID", "category": "8", "code": 4}],
            VOCABULARY_SCHEMA,
        )
    )
    feed = make_df(spark, [{"companyID": 7}, {"companyID": 8}], OFFER_FEED_SCHEMA)
    vocabulary.extend(feed)
    vocabulary.extend(feed)
    assert sorted(vocabulary.table.read().collect()) == [
        ("companyID", "7", 5),
        ("companyID", "8", 4),
    ]
