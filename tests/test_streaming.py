"""Test that streaming results match batch results with out-of-order micro-batches, restarts and batch replays."""

from __future__ import annotations

import time
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farepick.plans.rank import rank
from farepick.queries import streams_sql
from farepick.queries.ranking import prepare_saved_model_settings
from farepick.queries.tables import table_path, train_offers, load_test_offers
from farepick.schema import (
    OFFER_FEED_SCHEMA,
    TREE_NODES_SCHEMA,
    UNLABELLED_OFFERS_SCHEMA,
)
from farepick.sources.keyed_table import KeyedTable
from farepick.sources.workspace import materialize
from farepick.streaming.offers import (
    CarrierRateStream,
    OfferFeatureStream,
    ProfileStatsStream,
)
from farepick.streaming.ranking import RankingStream
from farepick.streaming.scores import DailyHitRateStream, ShortlistStream
from tests.comparing import assert_same_rows, run_sql
from tests.rows import make_df, make_stump, write_table


@pytest.fixture
def deliver(tmp_path, tiny_dir):
    """Provide a function that writes selected thirds of a shuffled table to the source directory and returns its path."""
    source = tmp_path / "arrivals"
    source.mkdir()

    def write_splits(table_name: str, *split_indices: int) -> str:
        table = pq.read_table(table_path(tiny_dir, table_name))
        row_order = np.random.default_rng(0).permutation(table.num_rows)
        for split_index in split_indices:
            pq.write_table(
                table.take(row_order[split_index::3]),
                source / f"{len(list(source.iterdir()))}.parquet",
            )
        return str(source)

    return write_splits


def run_with_failure_and_restart(job, source: str, monkeypatch):
    """Fail the second micro-batch just after its first write, then restart the job."""
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, *args, version, **kwargs):
        original_upsert(table, *args, version=version, **kwargs)
        if version == 1:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        job.catch_up(source, files_per_batch=1)
    assert not job.result().isEmpty()
    return job.catch_up(source, files_per_batch=1)


def test_offer_feature_stream_deduplicates_deliveries(
    spark, tmp_path, tiny_dir, deliver
):
    job = OfferFeatureStream(spark, str(tmp_path / "job"))
    assert job.result() is None
    job.catch_up(deliver("offer_feed", 0, 1), files_per_batch=1)
    assert_same_rows(
        job.catch_up(deliver("offer_feed", 2, 0)),
        run_sql(streams_sql.STREAM_OFFER_FEATURES, tiny_dir),
    )


@pytest.mark.parametrize(
    ("stream", "table", "sql"),
    [
        pytest.param(
            CarrierRateStream,
            "train_offers",
            streams_sql.STREAM_CARRIER_POPULARITY,
            id="carriers",
        ),
        pytest.param(
            ProfileStatsStream,
            "offer_feed",
            streams_sql.STREAM_PROFILE_STATS,
            id="profiles",
        ),
        pytest.param(
            ShortlistStream,
            "scored_offers",
            streams_sql.STREAM_TOP_OFFERS,
            id="shortlists",
        ),
    ],
)
def test_upsert_streams_match_batch_after_restart(
    spark, tmp_path, tiny_dir, deliver, monkeypatch, stream, table, sql
):
    result = run_with_failure_and_restart(
        stream(spark, str(tmp_path / "job")), deliver(table, 0, 1, 2), monkeypatch
    )
    assert_same_rows(result, run_sql(sql, tiny_dir))


def test_daily_hit_rate_updates_on_late_data(
    spark, tmp_path, tiny_dir, deliver, monkeypatch
):
    job = DailyHitRateStream(
        spark, str(tmp_path / "job"), train_offers(spark, tiny_dir)
    )
    result = run_with_failure_and_restart(
        job, deliver("scored_offers", 0, 1, 2), monkeypatch
    )
    assert_same_rows(result, run_sql(streams_sql.STREAM_DAILY_HIT_RATE, tiny_dir))


def test_searches_are_reranked_as_offers_arrive(
    spark, tmp_path, tiny_dir, deliver, monkeypatch
):
    job = RankingStream(
        spark, str(tmp_path / "job"), prepare_saved_model_settings(spark, tiny_dir)
    )
    result = run_with_failure_and_restart(
        job, deliver("test_offers", 0, 1, 2), monkeypatch
    )
    assert_same_rows(result, run_sql(streams_sql.STREAM_RANK_OFFERS, tiny_dir))


def test_profile_with_no_remaining_offers_is_deleted(spark, tmp_path):
    job = ProfileStatsStream(spark, str(tmp_path / "job"))
    source = tmp_path / "arrivals"
    for index, (delivery_id, profile_id, expected_profile_id) in enumerate(
        [(1, 10, 10), (3, 30, 30), (2, 20, 30)]
    ):
        offer = {"delivery_id": delivery_id, "profileId": profile_id, "selected": 1}
        write_table(source / f"{index}.parquet", [offer], OFFER_FEED_SCHEMA)
        assert job.catch_up(str(source)).collect() == [
            (expected_profile_id, 1, 1, 12.0, None, 0.0, None)
        ]


def test_stored_offers_are_sorted_by_profile_and_dropped_when_profile_becomes_null(
    spark, tmp_path
):
    job = ProfileStatsStream(spark, str(tmp_path / "job"))
    source = str(tmp_path / "arrivals")
    key_exprs = [
        "id AS Id",
        "id AS delivery_id",
        "xxhash64(id) AS profileId",
        "'a' AS ranker_id",
        "0L AS selected",
    ]
    spark.range(0, 100, 1, 1).selectExpr(*key_exprs).to(
        OFFER_FEED_SCHEMA
    ).write.parquet(source)
    job.catch_up(source)
    [data_file] = (tmp_path / "job/offers_by_traveller/data").glob("*/*.parquet")
    assert (np.diff(pq.read_table(data_file)["profileId"].to_numpy() / 2) >= 0).all()

    write_table(
        tmp_path / "arrivals/late.parquet",
        [{"Id": 7, "delivery_id": 200, "profileId": None}],
        OFFER_FEED_SCHEMA,
    )
    assert job.catch_up(source).count() == 99


def test_missing_column_fails_stream_and_reports_file_name(spark, tmp_path):
    job = CarrierRateStream(spark, str(tmp_path / "job"))
    source = tmp_path / "arrivals"
    offer = {"legs0_segments0_marketingCarrier_code": "SU", "selected": 1}
    write_table(source / "good.parquet", [offer])
    job.catch_up(str(source))
    write_table(source / "bad.parquet", [offer], UNLABELLED_OFFERS_SCHEMA)
    with pytest.raises(
        StreamingQueryException,
        match="bad.parquet: required column selected is missing",
    ):
        job.catch_up(str(source))
    assert job.result().first().popularity == 1
    assert list((tmp_path / "job/checkpoint/state").rglob("*.changelog"))


def test_stream_and_batch_rankings_match_with_extra_feature_column(
    spark, tmp_path, tiny_dir, monkeypatch
):
    offers = (
        load_test_offers(spark, tiny_dir)
        .drop("selected")
        .selectExpr("*", "pmod(hash(Id), 20) AS surcharge")
    )
    offers.repartition(2).write.parquet(source := str(tmp_path / "arrivals"))
    make_df(spark, make_stump(0, feature="surcharge"), TREE_NODES_SCHEMA).write.parquet(
        models_path := str(tmp_path / "models")
    )
    settings = replace(
        prepare_saved_model_settings(spark, tiny_dir),
        unlabelled_offers=source,
        models=models_path,
    )
    expected = rank(spark, settings)
    broadcasts = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcasts.append(value) or original_broadcast(value),
    )
    assert_same_rows(
        RankingStream(spark, str(tmp_path / "job"), settings).catch_up(source, 1),
        expected,
    )
    assert len(broadcasts) == 2
    assert (
        expected.join(offers, "Id")
        .filter("selected = 1")
        .selectExpr("avg(int(surcharge >= 10))")
        .first()[0]
        > 0.8
    )


def get_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    # Executor metrics reach the status store shortly after their tasks finish.
    time.sleep(0.3)
    spark.range(1).collect()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


@pytest.mark.parametrize(
    "stream", [ShortlistStream, ProfileStatsStream, DailyHitRateStream]
)
def test_small_batch_does_not_shuffle_large_state_table(
    spark, tmp_path, set_option, stream
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "50KB")
    key_exprs = [
        "id AS Id",
        "id AS delivery_id",
        "id AS profileId",
        "md5(string(id)) AS ranker_id",
        "0L AS selected",
    ]
    offers = spark.range(100_003).selectExpr(
        *key_exprs, "0D AS pred_score", "localtimestamp() AS requestDate"
    )
    job = stream(
        spark,
        str(tmp_path / "job"),
        *[materialize(offers)] * (stream is DailyHitRateStream),
    )
    cumulative_bytes = [get_shuffle_write_bytes(spark)]
    for batch in (offers.filter("Id < 100000"), offers.filter("Id >= 100000")):
        batch.to(stream.arrivals).write.parquet(
            str(tmp_path / "arrivals"), mode="append"
        )
        job.start(str(tmp_path / "arrivals")).awaitTermination()
        cumulative_bytes.append(get_shuffle_write_bytes(spark))
    large_batch_bytes, small_batch_bytes = np.diff(cumulative_bytes)
    assert large_batch_bytes > 1_000_000 and small_batch_bytes < 20_000
