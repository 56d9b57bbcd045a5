"""End-to-end job tests: holdout accuracy, data leakage, reports, restarts and the CLI."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest

from farepick import cli
from farepick.evaluation.breakdowns import CHEAPEST_FIRST_SCORE
from farepick.evaluation.metrics import compute_booked_ranks
from farepick.learning.ensemble import Ensemble
from farepick.operators.carriers import carrier_rates
from farepick.operators.feature_table import get_feature_names
from farepick.plans.prepare import prepare
from farepick.plans.settings import Settings
from farepick.plans.train import train
from farepick.queries.tables import table_path, train_offers, load_test_offers
from farepick.queries.upkeep_sql import EXTEND_VOCABULARY
from farepick.sources.outputs import read_ranking


def make_settings(data_dir: str, folder: Path) -> Settings:
    inputs = {"labelled_offers": "train_offers", "unlabelled_offers": "test_offers"}
    return Settings.under(
        str(folder),
        **{name: table_path(data_dir, table) for name, table in inputs.items()},
    )


def assert_beats_cheapest_first(scores, offers) -> None:
    joined_df = scores.join(offers.select("Id", "totalPrice"), "Id")
    ranks = compute_booked_ranks(
        joined_df, {"learned": "pred_score", "cheapest": CHEAPEST_FIRST_SCORE}
    ).toPandas()
    assert len(ranks) >= 50
    assert (ranks.learned / ranks.group_size).mean() < 0.4
    assert (ranks.learned <= 3).mean() > (ranks.cheapest <= 3).mean() + (
        0.05 if len(ranks) >= 500 else 0
    )


@pytest.fixture(scope="module")
def tables(spark, data_dir, tmp_path_factory) -> Settings:
    settings = make_settings(data_dir, tmp_path_factory.mktemp("tables"))
    prepare(spark, settings, 0.8)
    return settings


@pytest.fixture
def prepared(tables, tmp_path) -> Settings:
    return replace(
        tables, models=str(tmp_path / "models"), reports=str(tmp_path / "reports")
    )


def read_report(spark, settings: Settings, name: str):
    return spark.read.parquet(f"{settings.reports}/{name}")


def test_training_and_validation_tables_have_the_same_329_features(spark, tables):
    training_df = spark.read.parquet(tables.training_table)
    validation_df = spark.read.parquet(tables.validation_table)
    assert len(get_feature_names(training_df)) == 329
    assert training_df.dtypes[5:] == validation_df.dtypes[3:]


def test_cli_uses_extra_input_columns_end_to_end(spark, tiny_dir, tmp_path, capsys):
    select_exprs = (
        "*",
        "taxes * 2 AS `fuel surcharge`",
        "substr(searchRoute, 1, 3) AS origin",
    )
    train_offers(spark, tiny_dir).selectExpr(*select_exprs).write.parquet(
        str(tmp_path / "labelled")
    )
    unlabelled_df = load_test_offers(spark, tiny_dir).drop("selected")
    unlabelled_df.selectExpr(*select_exprs).write.parquet(str(tmp_path / "unlabelled"))
    paths = {
        "labelled_offers": "labelled",
        "unlabelled_offers": "unlabelled",
        "output_folder": "out",
    }
    settings_file = tmp_path / "settings.json"
    settings_file.write_text(
        json.dumps({name: str(tmp_path / folder) for name, folder in paths.items()})
    )

    cli.main(["run", str(settings_file), "--budget", "quick", "--diversify"])
    settings = Settings.load(spark, str(settings_file))
    assert {"fuel surcharge", "origin"} < set(
        Ensemble.load(spark, settings.models).members[0]["features"]
    )
    ranking = read_ranking(spark, settings.ranking).toPandas()
    assert len(ranking) == unlabelled_df.count()
    assert all(
        sorted(ranks) == list(range(1, len(ranks) + 1))
        for _, ranks in ranking.groupby("ranker_id").selected
    )

    cli.main(["importance", str(settings_file), "--top", "3"])
    assert "feature_rank" in capsys.readouterr().out
