"""Tests for streaming exact deduplication, using a group-by on the full text as the reference."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from farepick.llm.exact_dedup import ExactDeduplicator, sha256
from farepick.llm.queries import exact_duplicates
from farepick.llm.queries_sql import EXACT_DUPLICATES_SQL
from tests.comparing import assert_same_rows, run_sql


def write_documents(path: Path, rows: list[tuple]) -> None:
    path.parent.mkdir(exist_ok=True)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    conflicting_columns = dict.fromkeys(
        ["digest", "locator", "file", "bits", "kept"],
        pa.array([0.5] * len(rows), pa.float64()),
    )
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, **conflicting_columns}),
        path,
        row_group_size=20,
    )


def brute_force_dedup(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in groups.values()
        for rank, doc_id in enumerate(ids)
    )


def count_decisions(decisions_df) -> Counter:
    return Counter(
        map(
            tuple,
            decisions_df.select("doc_id", "keep_id", "group_size", "kept").collect(),
        )
    )


def random_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (rng.randrange(500), "".join(rng.choices("aA  \t\n\x0c ", k=rng.randrange(5))))
        for _ in range(80)
    ]


def weak_digest(text):
    return length(text).cast("string").cast("binary")


def test_job_matches_reference_sql(spark, data_dir, no_broadcasts):
    assert_same_rows(
        exact_duplicates(spark, data_dir), run_sql(EXACT_DUPLICATES_SQL, data_dir)
    )


@pytest.mark.parametrize("digest", [sha256, weak_digest], ids=["sha256", "colliding"])
def test_state_persists_across_batches_and_restarts(spark, tmp_path, digest):
    source_dir, rows = tmp_path / "in coming", []
    for seed in range(2):
        # With the weak digest, the two long texts collide across runs but never within a run.
        rows += (new_rows := [*random_rows(seed), (900 + seed, f"long text {seed}")])
        write_documents(source_dir / f"{seed} [é]%20.parquet", new_rows)
        job = ExactDeduplicator(
            spark, str(source_dir), str(tmp_path / "job"), digest=digest
        )
        assert count_decisions(job.catch_up()) == brute_force_dedup(rows)
    assert list((tmp_path / "job/checkpoint/state").rglob("*.changelog"))


@pytest.mark.parametrize(
    "step", ["_collisions", "_record"], ids=["before the commit", "after the commit"]
)
def test_batch_replay_is_idempotent(spark, tmp_path, monkeypatch, step):
    rows = random_rows(3)
    original_step = getattr(ExactDeduplicator, step)
    write_documents(tmp_path / "in/0.parquet", rows[:40])
    write_documents(tmp_path / "in/1.parquet", rows[40:])

    def fail_after_step(*args):
        original_step(*args)
        raise InterruptedError

    job = ExactDeduplicator(spark, str(tmp_path / "in"), str(tmp_path / "job"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ExactDeduplicator, step, fail_after_step)
        job.catch_up(files_per_batch=1)
    assert count_decisions(job.catch_up(files_per_batch=1)) == brute_force_dedup(rows)


def test_handles_edge_cases(spark, tmp_path):
    write_documents(tmp_path / "in/0.parquet", [])
    job = ExactDeduplicator(spark, str(tmp_path / "in"), str(tmp_path / "job"))
    assert (
        job.decisions().collect()
        == job.catch_up().collect()
        == job.kept_documents().collect()
        == []
    )

    long_text = "word " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (3, " " * 100_000),
        (4, "\n"),
        (5, long_text + "a"),
        (6, long_text + "b"),
    ]
    rows += [
        (7, "twice"),
        (7, "twice"),
        (None, "twice"),
        (None, "nameless"),
        (None, "nameless"),
    ]
    write_documents(tmp_path / "in/1.parquet", rows)
    assert count_decisions(job.catch_up()) == brute_force_dedup(rows)
    deduplicated_df = job.kept_documents()
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 3, 5, 6, 7, None]
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "digest",
        "locator",
        "file",
        "bits",
        "kept",
    ]
