"""Tests for source mixing: targets match iterative redistribution, and blocks are equal-sized and evenly interleaved."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from farepick.llm.mixing import SourceMix, SourceSizes
from farepick.llm.queries import source_mix, build_standard_mix
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    by_id,
    random_words,
    get_physical_plan,
    table,
    with_conflicting_columns,
)

CORPUS = "doc_id long, source string, text string"
WEIGHTS = "source string, weight double"


def compute_capped_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)
    }, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets |= {source: 2 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def assert_meets_targets(usage: list[dict]) -> None:
    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = compute_capped_targets(sizes)
    for row in usage:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert abs(sampled_words[row["source"]] - row["target"]) <= 0.5
        epochs = sampled_words[row["source"]] / max(row["source_size"], 1)
        assert (
            math.floor(epochs) * row["size"]
            <= row["taken"]
            <= math.ceil(epochs) * row["size"]
            <= 2 * row["size"]
        )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(7)
    return table(
        spark,
        [
            (doc_id, rng.choice("aabbbbc"), "word " * rng.randrange(80))
            for doc_id in range(600)
        ],
        CORPUS,
    )


def build_small_mix(corpus, seed: int = 0) -> SourceMix:
    weights_df = table(
        corpus.sparkSession, [("a", 5.0), ("b", 2.0), ("c", 1.0)], WEIGHTS
    )
    return SourceMix(
        SourceSizes(corpus),
        weights_df,
        total_share=1.0,
        max_epochs=3,
        block_words=16,
        seed=seed,
    )


@pytest.fixture(scope="module")
def mix(corpus) -> SourceMix:
    return build_small_mix(corpus)


def test_job_meets_targets_without_python_udfs(spark, data_dir):
    usage_df = source_mix(spark, data_dir)
    assert not any(
        operator in get_physical_plan(usage_df)
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
    assert_meets_targets(by_id(usage_df))


def test_schedule_has_equal_blocks_and_every_prefix_matches_weights(mix):
    chunks = mix.schedule().toPandas().sort_values(["slot", "offset"])
    slots = chunks.groupby("slot").agg(
        source=("source", "max"), n_words=("n_words", "sum"), n=("source", "nunique")
    )
    assert (slots.n == 1).all() and (
        chunks.offset == chunks.groupby("slot").n_words.cumsum() - chunks.n_words
    ).all()
    for source, share in {"a": 5 / 8, "b": 2 / 8, "c": 1 / 8}.items():
        assert set(slots[slots.source == source].n_words.iloc[:-1]) == {16}
        assert (
            np.abs(
                (slots.source == source).cumsum() - share * np.arange(1, len(slots) + 1)
            ).max()
            < 5
        )
    doc_offsets = chunks.groupby(["doc_id", "epoch"]).n_words.cumsum() - chunks.n_words
    assert (chunks.first_word == doc_offsets).all()
    epoch0_ids, epoch1_ids = (
        chunks[(chunks.source == "a") & (chunks.epoch == epoch)]
        .doc_id.unique()
        .tolist()
        for epoch in (0, 1)
    )
    assert (
        set(epoch1_ids) < set(epoch0_ids)
        and epoch0_ids != sorted(epoch0_ids)
        and epoch1_ids != epoch0_ids[: len(epoch1_ids)]
    )


def test_mix_depends_on_seed_but_not_partitioning(
    corpus, mix, set_option, no_broadcasts
):
    expected = mix.schedule().toArrow()
    assert (
        build_small_mix(corpus, seed=1).schedule().exceptAll(mix.schedule()).count() > 0
    )
    set_option("spark.sql.shuffle.partitions", 3)
    assert_same_rows(build_small_mix(corpus.repartition(5)).schedule(), expected)


def test_resampling_returns_scheduled_documents_without_shuffle(mix):
    scheduled_df = mix.schedule().select("doc_id", "epoch").distinct()
    assert_same_rows(mix.resampled().select("doc_id"), scheduled_df.select("doc_id"))
    assert "hashpartitioning" not in get_physical_plan(mix.resampled())


def test_chunks_reconstruct_document_in_each_epoch(spark):
    texts = {
        doc_id: " \n"[doc_id % 2].join(random_words(doc_id, 7 * doc_id)) + "\t"
        for doc_id in range(1, 9)
    } | {None: "no  id"}
    rows = [(doc_id, "abc"[(doc_id or 0) % 3], text) for doc_id, text in texts.items()]
    corpus = with_conflicting_columns(
        table(spark, [*rows, rows[0], (9, "a", None)], CORPUS),
        "name",
        "pieces",
        "words",
    )
    mix = SourceMix(
        sizes := SourceSizes(corpus),
        sizes.weighted_in_turn([1]),
        2.0,
        max_epochs=2,
        block_words=16,
    )
    chunks = mix.texts().toArrow()
    assert_same_rows(mix.schedule(), chunks.drop_columns("text"))

    reconstructed = defaultdict(str)
    for chunk in chunks.sort_by(
        [("slot", "ascending"), ("offset", "ascending")]
    ).to_pylist():
        assert len(chunk["text"].split()) == chunk["n_words"]
        reconstructed[chunk["doc_id"], chunk["epoch"]] += chunk["text"]
    assert reconstructed == {
        (doc_id, epoch): text * (2 if doc_id == 1 else 1)
        for doc_id, text in texts.items()
        for epoch in (0, 1)
    }


def test_handles_edge_cases(spark):
    rows = [
        (1, None, "a b c"),
        (1, None, "a b c"),
        (None, "é", "a\x0bb c"),
        (2, "Z", None),
        (3, "", ""),
    ]
    rows += [
        (4, "a", "word " * 200_000),
        (5, "😀", "x " * 90_000),
        (6, "￿", "y " * 70_000),
    ]
    corpus = with_conflicting_columns(
        table(spark, rows, CORPUS), "size", "epoch", "limits", "row_no"
    )
    mix = build_standard_mix(corpus)
    usage = by_id(mix.usage())
    assert [row["size"] for row in usage] == [3, 3, 0, 0, 200_000, 90_000, 70_000, 2]
    assert_meets_targets(usage)
    assert mix.resampled().dtypes == corpus.dtypes

    edge_case_weights_df = table(
        spark,
        [("a", None), ("é", -1.0), ("😀", math.nan), (None, 1.0), (None, 0.0)],
        WEIGHTS,
    )
    assert [
        row.doc_id
        for row in SourceMix(SourceSizes(corpus), edge_case_weights_df)
        .resampled()
        .collect()
    ] == [1, 1]
    assert build_standard_mix(corpus.limit(0)).usage().collect() == []
