"""Tests that feature preparation stays efficient on large tables. All offers are synthetic."""

from __future__ import annotations

import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from farepick.functions.batches import to_matrix, to_matrix_parts
from farepick.operators.feature_table import SCORING_CONTEXT, build_scoring_features
from farepick.operators.splitting import split_by_position
from farepick.operators.vocabulary import apply_vocabulary, fit_vocabulary
from farepick.plans.prepare import FittedOffers, fit
from farepick.queries.tables import create_run_settings, train_offers
from farepick.session import BATCH_SETTING, HUGE_METHOD_LIMIT_KEY
from tests.comparing import assert_same_rows
from tests.rows import make_df, random_offers, values, write_table
from tests.test_large_tables import get_physical_plan


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory) -> FittedOffers:
    data_dir = tmp_path_factory.mktemp("data")
    write_table(data_dir / "train_offers.parquet", random_offers(3, 40))
    return fit(
        train_offers(spark, str(data_dir)),
        create_run_settings(spark, str(data_dir), "features"),
    )


def test_training_features_set_codegen_and_batch_limits_only_when_unset(
    spark, fitted, set_option
):
    overrides = {HUGE_METHOD_LIMIT_KEY: "20000", BATCH_SETTING: "32m"}
    for name, value in overrides.items():
        set_option(name, value)
    fitted.training_features()
    assert {name: spark.conf.get(name) for name in overrides} == overrides
    for name in overrides:
        spark.conf.unset(name)
    fitted.training_features()
    assert [spark.conf.get(name) for name in overrides] == ["8000", str(4 << 20)]


@pytest.mark.parametrize(
    "side", ["training", "scoring", "scoring with large statistics"]
)
def test_binary_encoding_of_history_features_preserves_values(
    spark, fitted, set_option, side
):
    if side.endswith("large statistics"):
        set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    unseen = make_df(
        spark, [*random_offers(4, 10), {"Id": 999, "profileId": 99, "companyID": 99}]
    )
    vectors = (
        fitted.training_features()
        if side == "training"
        else build_scoring_features(unseen, fitted.state_for_scoring())
    )
    vectors = vectors.with_columns(SCORING_CONTEXT)
    expected, encoded = (
        df.toArrow().sort_by("Id") for df in (vectors.rows, vectors.for_tasks)
    )
    assert [field.type for field in encoded["features"].type][-2:] == [pa.binary()] * 2
    assert (
        encoded.select(vectors.keys).to_pylist()
        == expected.select(vectors.keys).to_pylist()
    )
    decoded = np.hstack(to_matrix_parts(encoded["features"].combine_chunks()))
    np.testing.assert_array_equal(
        decoded, to_matrix(expected["features"].combine_chunks())
    )


def get_offers_subplan(df) -> str:
    """Return the offers subplan, which Spark prints first, from the final operator down to the scan."""
    return get_physical_plan(df).split("Scan")[0]


def test_training_offers_are_shuffled_once_when_search_counts_are_large(
    fitted, monkeypatch
):
    expected = fitted.training_features().rows.toArrow()
    counts = fitted.encodings.search_counts
    for module in ("skew", "entity_stats"):
        monkeypatch.setattr(
            f"farepick.operators.{module}.is_broadcastable",
            lambda table: table is not counts,
        )
    actual = fitted.training_features().rows
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)", get_offers_subplan(actual)
    ) == ["ranker_id"]
    assert_same_rows(actual, expected)


def test_vocabulary_handles_delimiter_characters_in_categories(spark):
    categories = ["", "\0", "\x1f", ",", "a,b", "\xfe", "\xff", "\ufffd"]
    columns = ["searchRoute", "frequentFlyer"]
    df = make_df(
        spark,
        [
            dict(zip(columns, pair))
            for pair in zip([*categories, None], [None, *categories])
        ],
    )
    encoded = apply_vocabulary(df, fit_vocabulary(df, columns), columns)
    codes = range(len(categories))
    assert values(encoded, *columns) == list(zip([*codes, -1], [-1, *codes]))


def test_train_split_filter_is_pushed_down(spark, tmp_path, set_option):
    set_option("spark.sql.maxMetadataStringLength", 1_000)
    write_table(
        tmp_path / "train_offers.parquet",
        [{"ranker_id": f"s{i // 15}"} for i in range(100)],
    )
    train = split_by_position(train_offers(spark, str(tmp_path))).train
    assert values(train, "Id") == list(range(90))
    assert "LessThanOrEqual(Id,89)" in get_physical_plan(train)
