"""Tests for the built-in training jobs: output columns, keys, model quality and settings propagation."""

from __future__ import annotations

import json
import os
from dataclasses import replace

import pandas as pd
import pytest

from farepick import cli
from farepick.evaluation.comparisons import PENALTY_CANDIDATES
from farepick.operators.carriers import (
    POPULARITY_FEATURES,
    add_carrier_popularity,
    carrier_rates,
)
from farepick.operators.feature_table import build_scoring_features
from farepick.plans.settings import Settings
from farepick.queries import ranking_sql
from farepick.queries.features_sql import offer_features_sql
from farepick.queries.ranking import tune_then_rerank
from farepick.queries.tables import table_path, train_offers, load_test_offers
from farepick.sources.fitted_state import load_state
from tests.comparing import assert_same_rows, run_sql

RESULT_COLUMNS = ["n_searches", "hit_rate", "is_best"]


def compute_ranks(offers: pd.DataFrame, score_column: str = "pred_score") -> pd.Series:
    return (
        offers.sort_values([score_column, "Id"], ascending=[False, True])
        .groupby("ranker_id")
        .cumcount()
        + 1
    )


def compute_booked_ranks(
    offers: pd.DataFrame, score_column: str = "pred_score"
) -> pd.Series:
    return (
        compute_ranks(offers, score_column)
        .where(offers.selected == 1)
        .groupby(offers.ranker_id)
        .min()
    )


def reference_rerank(data_dir: str, passes: list[tuple]) -> pd.DataFrame:
    sql = f"""
        SELECT Id, ranker_id, pred_score, {", ".join(PENALTY_CANDIDATES)}
        FROM ({ranking_sql.ENSEMBLE_SCORE}) JOIN ({offer_features_sql("test_offers")}) USING (Id, ranker_id)"""
    offers = run_sql(sql, data_dir).to_pandas().sort_values("Id", ignore_index=True)
    for column, penalty_pct, step in passes:
        group_key = (
            offers[column]
            if step == 1
            else ((offers[column] / step).round() * step).replace(24, 0)
        )
        max_score = offers.groupby(
            [offers.ranker_id, group_key], dropna=False
        ).pred_score.transform("max")
        offers["pred_score"] -= penalty_pct / 100 * (max_score - offers.pred_score)
    return offers


def write_settings_file(tmp_path, data_dir: str, **overrides) -> str:
    tables = {"labelled_offers": "train_offers", "unlabelled_offers": "test_offers"}
    paths = {name: table_path(data_dir, table) for name, table in tables.items()}
    (tmp_path / "settings.json").write_text(
        json.dumps({"output_folder": str(tmp_path / "out"), **paths, **overrides})
    )
    return str(tmp_path / "settings.json")


def test_rank_applies_reranking_passes_from_settings_file(spark, tiny_dir, tmp_path):
    passes = [
        ("legs1_arrivalAt_hour", 30, 4),
        ("miniRules0_statusInfos", 50, 1),
        ("legs0_departureAt_hour", 20, 2),
    ]
    pass_configs = [
        {"column": name, "strength": penalty_pct / 100, "hour_round": step}
        for name, penalty_pct, step in passes
    ]
    cli.main(["prepare", write_settings_file(tmp_path, tiny_dir)])
    artifact_paths = {
        "vocabulary": table_path(tiny_dir, "category_codes"),
        "models": table_path(tiny_dir, "tree_nodes"),
    }
    cli.main(
        [
            "rank",
            write_settings_file(
                tmp_path, tiny_dir, reranking=pass_configs, **artifact_paths
            ),
            "--keep-scores",
        ]
    )
    actual = pd.read_parquet(tmp_path / "out/reports/scores").sort_values("Id")
    assert actual.pred_score.tolist() == pytest.approx(
        reference_rerank(tiny_dir, passes).pred_score.tolist(), abs=1e-9
    )


def test_configured_quirks_apply_to_training_validation_and_scoring(
    spark, tiny_dir, tmp_path
):
    quirks = dict.fromkeys(
        ["split_by_row", "count_filled_durations", "own_carrier_rates"], True
    )
    cli.main(
        [
            "prepare",
            path := write_settings_file(tmp_path, tiny_dir, quirks=quirks),
            "--holdout",
            "1503",
        ]
    )
    settings = Settings.load(spark, path)
    offers = train_offers(spark, tiny_dir)
    train_df = spark.read.parquet(settings.training_table)
    validation_df = spark.read.parquet(settings.validation_table)
    keys = offers.select("Id", "ranker_id").toPandas().sort_values("Id")
    train_keys = keys[:1503]
    validation_keys = (
        keys[1503:].groupby("ranker_id").filter(lambda search: len(search) > 10)
    )
    assert keys.ranker_id.iloc[1502] == keys.ranker_id.iloc[1503]
    for df, expected in ((train_df, train_keys), (validation_df, validation_keys)):
        assert (
            sorted(row.Id for row in df.select("Id").collect()) == expected.Id.tolist()
        )
        split_offers = offers.join(df, "Id", "semi")
        popularity_df = add_carrier_popularity(
            split_offers, carrier_rates(split_offers)
        )
        assert_same_rows(
            df.select("Id", *POPULARITY_FEATURES),
            popularity_df.select("Id", *POPULARITY_FEATURES),
        )

    state = load_state(spark, settings.statistics, settings.vocabulary)
    scoring_df = build_scoring_features(
        load_test_offers(spark, tiny_dir), state
    ).table()
    assert scoring_df.where("carrier0_pop != 0").isEmpty()
    for df in (train_df, validation_df, scoring_df):
        assert df.where(
            "n_segments_leg1 < 3 OR is_direct_leg0 + is_direct_cheapest > 0"
        ).isEmpty()
