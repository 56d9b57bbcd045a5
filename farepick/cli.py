"""Command-line interface with one subcommand per job. Paths are configured in a settings file."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from farepick.evaluation.comparisons import select_reranking_passes
from farepick.learning.ensemble import Ensemble
from farepick.learning.importance import top_features
from farepick.learning.params import BUDGETS
from farepick.learning.tuning import STUDIES
from farepick.operators.reranking import DIVERSITY_PASSES
from farepick.operators.splitting import TRAIN_SHARE
from farepick.plans.experiment import run_backtest, run_experiment, run_tuning
from farepick.plans.full_run import run_all
from farepick.plans.prepare import load_prepared, prepare
from farepick.plans.rank import explain_ranking, rank
from farepick.plans.releases import live
from farepick.plans.retrain import retrain
from farepick.plans.settings import Settings
from farepick.plans.train import RECIPES, train
from farepick.plans.upkeep import apply_feed
from farepick.session import build_session
from farepick.sources.inputs import read_offers, read_scores
from farepick.sources.outputs import save_table
from farepick.streaming.offers import (
    CarrierRateStream,
    OfferFeatureStream,
    ProfileStatsStream,
)
from farepick.streaming.ranking import RankingStream
from farepick.streaming.scores import DailyHitRateStream, ShortlistStream

Arguments = argparse.Namespace

_STREAM_FACTORIES = {
    "offer-features": lambda spark, folder, settings: OfferFeatureStream(spark, folder),
    "profile-stats": lambda spark, folder, settings: ProfileStatsStream(spark, folder),
    "carrier-rates": lambda spark, folder, settings: CarrierRateStream(spark, folder),
    "shortlists": lambda spark, folder, settings: ShortlistStream(spark, folder),
    "daily-hit-rate": lambda spark, folder, settings: DailyHitRateStream(
        spark, folder, read_offers(spark, settings.labelled_offers)
    ),
    "ranking": RankingStream,
}


def _apply_diversify_option(settings: Settings, args: Arguments) -> Settings:
    return replace(settings, reranking=DIVERSITY_PASSES) if args.diversify else settings


def _prepare(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Build the training table and save the fitted state."""
    prepare(spark, settings, args.holdout)


def _train(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Train rankers on the prepared table and save them."""
    recipes = args.recipes and [RECIPES[name] for name in args.recipes]
    train(spark, settings, recipes, BUDGETS[args.budget], args.validate)


def _rank(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Rank the unlabelled offers and write the result."""
    rank(
        spark,
        _apply_diversify_option(settings, args),
        args.single_file,
        args.keep_scores,
    )


def _run(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Prepare, train and rank, resuming an interrupted run at the first incomplete stage."""
    run_all(spark, _apply_diversify_option(settings, args), BUDGETS[args.budget])


def _experiment(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Train with a holdout and write the error analysis."""
    run_experiment(
        spark,
        settings,
        BUDGETS[args.budget],
        TRAIN_SHARE if args.holdout is None else args.holdout,
    )


def _tune(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Tune ranker hyperparameters on tables prepared with a holdout."""
    prepared = load_prepared(spark, settings, with_validation=True)
    run_tuning(prepared, settings, STUDIES[args.family, args.budget]).filter(
        "is_best"
    ).show(vertical=True)


def _passes(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Select re-ranking passes that improve the hit rate on logged scores and save the settings to the reports folder."""
    passes = select_reranking_passes(
        read_scores(spark, args.source), read_offers(spark, settings.labelled_offers)
    )
    replace(settings, reranking=tuple(passes)).save(
        spark, f"{settings.reports}/settings.json"
    )


def _explain(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Write per-feature score contributions for each unlabelled offer."""
    save_table(
        explain_ranking(spark, settings),
        f"{settings.reports}/explanations",
        dictionaries=False,
    )


def _retrain(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Retrain with incoming offers and promote the new version if it outperforms the current one."""
    retrain(spark, settings, args.source, BUDGETS[args.budget])


def _backtest(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Backtest monthly retraining."""
    run_backtest(spark, settings, BUDGETS[args.budget], args.months)


def _importance(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Show the most important features of a saved ranker by gain."""
    importance_df = top_features(
        Ensemble.load(spark, live(spark, settings).models).nodes, args.member, args.top
    )
    importance_df.orderBy("feature_rank").show(args.top, truncate=False)


def _upkeep(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Merge incoming offers into the stored offers, category codes, statistics and history."""
    apply_feed(spark, settings, args.source, args.folder, args.publish)


def _stream(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Run a streaming job that updates its output as new files arrive."""
    job = _STREAM_FACTORIES[args.job](spark, args.folder, settings)
    job.start(args.source, args.every, args.files_per_batch).awaitTermination()


def _rows_or_share(text: str) -> int | float:
    return int(text) if text.isdigit() else float(text)


_OPTIONS = {
    "--holdout": dict(
        type=_rows_or_share,
        metavar="CUT",
        help="train before this row number, or share such as 0.8",
    ),
    "--recipes": dict(
        choices=RECIPES, nargs="+", help="which rankers to train and add up"
    ),
    "--budget": dict(
        choices=BUDGETS,
        default="full",
        help="the tuned presets, or a few shallow trees",
    ),
    "--validate": dict(
        action="store_true", help="also log and report quality on the validation table"
    ),
    "--diversify": dict(
        action="store_true",
        help="re-rank by the outbound hours, whatever the settings say",
    ),
    "--keep-scores": dict(
        action="store_true", help="also store the scores in the reports folder"
    ),
    "--single-file": dict(
        action="store_true", help="write the ranking as one CSV part"
    ),
    "--family": dict(
        choices=("pairwise", "leafwise"),
        default="pairwise",
        help="trees limited by depth or by leaves",
    ),
    "--months": dict(
        type=int, default=3, help="how many of the latest months to score"
    ),
    "--member": dict(type=int, default=0, help="the ranker's number in the ensemble"),
    "--top": dict(type=int, default=10, help="how many features to show"),
    "--job": dict(
        choices=_STREAM_FACTORIES, required=True, help="which result to keep current"
    ),
    "--source": dict(
        required=True, help="the Parquet files of deliveries or logged scores"
    ),
    "--folder": dict(required=True, help="where the job keeps its tables between runs"),
    "--publish": dict(
        action="store_true", help="also put the new statistics and codes live"
    ),
    "--every": dict(
        metavar="INTERVAL",
        help='keep running, and look for files this often, such as "1 minute"',
    ),
    "--files-per-batch": dict(
        type=int, metavar="N", help="take at most this many files at a time"
    ),
    "--conf": dict(
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    ),
}

_COMMANDS: dict[Callable[[SparkSession, Settings, Arguments], None], Sequence[str]] = {
    _prepare: ["--holdout"],
    _train: ["--recipes", "--budget", "--validate"],
    _rank: ["--diversify", "--single-file", "--keep-scores"],
    _run: ["--budget", "--diversify"],
    _experiment: ["--budget", "--holdout"],
    _tune: ["--family", "--budget"],
    _passes: ["--source"],
    _explain: [],
    _retrain: ["--source", "--budget"],
    _backtest: ["--budget", "--months"],
    _importance: ["--member", "--top"],
    _upkeep: ["--source", "--folder", "--publish"],
    _stream: ["--job", "--source", "--folder", "--every", "--files-per-batch"],
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="farepick", description="Rank the flight offers of each search on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.removeprefix("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.add_argument("settings", help="the JSON settings file")
        for option in [*options, "--conf"]:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(command=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the active Spark session, creating one if needed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("farepick").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        settings=dict(pair.split("=", 1) for pair in args.conf)
    )
    args.command(spark, Settings.load(spark, args.settings), args)
