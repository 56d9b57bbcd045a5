"""Tests that random samples are exact in size, unbiased, and independent of input order and partitioning."""

from __future__ import annotations

import pytest

from farepick.operators.draws import SampleQuota, find_sampling_thresholds
from farepick.operators.missing import fill_sentinels, inject_missing
from farepick.operators.sampling import cap_groups, drop_random_groups
from farepick.operators.splitting import (
    assign_split_sides,
    split_by_month,
    split_by_position,
)
from farepick.queries import offers as jobs
from farepick.queries.tables import train_offers
from tests.comparing import assert_same_rows
from tests.rows import day, make_df, make_scored_searches, values


def sizes(df) -> dict[str, int]:
    return dict(df.groupBy("ranker_id").count().collect())


def test_cap_groups_preserves_small_searches_and_all_bookings(spark, both_paths):
    scored = make_scored_searches(
        spark, [(50, [1]), (200, [7]), (200, range(1, 151)), (1, [])]
    )
    capped = cap_groups(scored)
    capped_sizes = sizes(capped)
    assert (capped_sizes["s0"], capped_sizes["s3"]) == (50, 1)
    assert 48 <= capped_sizes["s1"] <= 60
    assert capped.filter("selected = 1").count() == 152
    assert_same_rows(cap_groups(scored.orderBy("pred_score").repartition(5)), capped)


def test_cap_groups_covers_jitter_range_and_samples_uniformly(spark):
    capped = cap_groups(make_scored_searches(spark, [(100, [])] * 200))
    assert set(sizes(capped).values()) == set(range(48, 60))
    assert capped.selectExpr("avg(IF(Id % 100 < 50, 1, 0))").first()[
        0
    ] == pytest.approx(0.5, abs=0.02)


@pytest.mark.parametrize(("frac", "n_left"), [(0.001, 99), (0.29, 71), (1, 0)])
def test_drops_exact_fraction_of_searches(spark, frac, n_left):
    remaining_sizes = sizes(
        drop_random_groups(make_scored_searches(spark, [(3, [1])] * 100), frac)
    )
    assert list(remaining_sizes.values()) == [3] * n_left


@pytest.mark.parametrize("frac", [0, -0.1, 1.1, float("nan")])
def test_rejects_invalid_fraction(spark, frac):
    with pytest.raises(ValueError, match="frac"):
        drop_random_groups(make_scored_searches(spark, [(3, [1])]), frac)


def test_search_range_widens_until_it_contains_sampling_threshold(spark):
    sampling_keys = spark.range(1000).selectExpr("0 AS draw", "id AS ticket")
    assert find_sampling_thresholds(
        lambda _: sampling_keys, [SampleQuota(10, 1000)]
    ) == [9]
    with pytest.raises(ValueError, match="fewer tickets"):
        find_sampling_thresholds(lambda _: sampling_keys, [SampleQuota(1001, 2000)])


def test_inject_missing_reaches_exact_target_rate(spark):
    df = spark.range(1000).selectExpr(
        "id AS Id",
        "id % 2 AS selected",
        "id AS profileId",
        "id % 2 = 0 AS flag",
        "CAST(id AS INT) AS full",
        "id * 1D AS also_full",
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN -1 WHEN 2 THEN -1 ELSE id END AS short",
        "IF(id < 9, -1, id) AS enough",
    )
    masked = inject_missing(df)
    actual = masked.toArrow().sort_by("Id").to_pydict()
    missing_indices = {
        name: {i for i, value in enumerate(column) if value == -1}
        for name, column in actual.items()
    }
    assert [len(missing_indices[name]) for name in df.columns] == [
        0,
        0,
        0,
        0,
        5,
        5,
        5,
        9,
    ]
    assert missing_indices["full"] != missing_indices["also_full"]
    assert all(value in (-1, i) for i, value in enumerate(actual["short"]))
    assert masked.dtypes == df.dtypes
    assert_same_rows(inject_missing(df.repartition(3)), masked)


def test_sentinel_values_depend_on_column_type(spark):
    filled = fill_sentinels(make_df(spark, [{"searchRoute": ""}]))
    columns = (
        "taxes",
        "companyID",
        "frequentFlyer",
        "searchRoute",
        "isVip",
        "requestDate",
    )
    assert values(filled, *columns) == [(-1, -1, "missing", "", None, None)]


def test_sampling_jobs_produce_expected_counts(spark, data_dir):
    offers = train_offers(spark, data_dir)
    original_sizes = sizes(offers)
    remaining_sizes = sizes(jobs.drop_random_groups(spark, data_dir))
    assert len(remaining_sizes) == len(original_sizes) - len(original_sizes) // 10
    assert remaining_sizes.items() <= original_sizes.items()

    capped_sizes = sizes(jobs.cap_groups(spark, data_dir).filter("selected = 0"))
    assert max(capped_sizes.values()) <= 59 < max(original_sizes.values())

    masked = jobs.inject_missing(spark, data_dir).toArrow().to_pydict()
    for name, n_missing, target, _ in jobs.missing_profile(spark, data_dir).collect():
        assert masked[name].count(-1) == max(n_missing, target)


@pytest.mark.parametrize("max_listed", [50, 0], ids=["filter", "join"])
def test_search_spanning_split_boundary_is_assigned_to_train(
    spark, both_paths, monkeypatch, max_listed
):
    monkeypatch.setattr("farepick.operators.splitting._MAX_LISTED_SEARCHES", max_listed)
    keys = (
        ["early"] * 5
        + ["straddling"]
        + ["late"] * 11
        + ["straddling"] * 11
        + ["small"] * 10
    )
    offers = make_df(
        spark, [{"Id": 7 * i - 40, "ranker_id": key} for i, key in enumerate(keys)]
    )
    offers = offers.select("Id", "ranker_id")
    train, validation = split_by_position(offers, cut=6)
    assert (
        sizes(train)
        == {"early": 5, "straddling": 12}
        == sizes(assign_split_sides(offers, cut=6).filter("side = 'train'"))
    )
    assert sizes(validation) == {"late": 11}
    assert split_by_position(offers, cut=1.0).validation.count() == 0


def test_monthly_folds_require_earlier_training_data(spark):
    searches = {
        "march": [day(0), day(40), None],
        "april": [day(35)] * 11,
        "june": [day(100)] * 11,
        "undated": [None],
    }
    rows = [
        {"ranker_id": key, "requestDate": date}
        for key, dates in searches.items()
        for date in dates
    ]
    folds = split_by_month(
        make_df(spark, rows).select("Id", "ranker_id", "requestDate"), n_months=3
    )
    actual = {
        month.month: (set(sizes(train)), set(sizes(validation)))
        for month, (train, validation) in folds.items()
    }
    assert actual == {4: ({"march"}, {"april"}), 6: ({"march", "april"}, {"june"})}
