"""Tests for benchmark decontamination, using a brute-force sliding-window search as the reference."""

from __future__ import annotations

import random
from functools import partial
from itertools import combinations

import pytest

from farepick.llm.decontamination import decontaminate, flag_contamination
from farepick.llm.excerpts import extract_candidate_excerpts
from farepick.llm.queries import benchmark_overlaps, read_table
from farepick.llm.spaced_seeds import OverlapRule, hash_words
from tests.llm.corpora import (
    by_id,
    documents,
    random_words,
    get_physical_plan,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def find_overlapping_positions(doc_words: list[str], item_words: list[str]) -> set[int]:
    width, max_mismatches = (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
    positions = set()
    for doc_start in range(len(doc_words) - width + 1 if len(item_words) >= 8 else 0):
        for item_start in range(len(item_words) - width + 1):
            matches = {
                doc_start + i
                for i in range(width)
                if doc_words[doc_start + i] == item_words[item_start + i]
            }
            positions |= matches if len(matches) >= width - max_mismatches else set()
    return positions


@pytest.mark.parametrize(
    "sizes",
    [{}, {"block_bytes": 250}, {"block_bytes": 250, "max_filter_bytes": 8}],
    ids=["one block", "several blocks", "a crowded filter"],
)
def test_overlaps_match_brute_force(spark, no_broadcasts, sizes):
    rng = random.Random(4)
    items = [
        random_words(seed, n_words, vocabulary=6)
        for seed, n_words in enumerate([5, 8, 12, 13, 20, 30, 30, 40])
    ]
    texts = []
    for seed in range(100, 220):
        words = random_words(seed, rng.randrange(25), vocabulary=6)
        for item in rng.sample(items, 2):
            noise_rate, pos = rng.choice([0, 0.1, 0.3]), rng.choice([0, len(words)])
            words[pos:pos] = [
                "other" if rng.random() < noise_rate else word
                for word in item[rng.choice([0, 0, 9]) :]
            ]
        texts.append(words)

    benchmark = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    actual = by_id(
        flag_contamination(documents(spark, map(" ".join, texts)), benchmark, **sizes)
    )
    assert 20 < sum(row["contaminated"] for row in actual) < 100
    for row, words in zip(actual, texts, strict=True):
        overlaps = {
            item_id: positions
            for item_id, item in enumerate(items)
            if (positions := find_overlapping_positions(words, item))
        }
        positions = set().union(*overlaps.values())
        assert (row["item_id"], row["n_shared_words"]) == (
            min(overlaps, default=None),
            len(positions),
        )
        assert (row["first_word"], row["last_word"]) == (
            min(positions, default=None),
            max(positions, default=None),
        )


@pytest.mark.parametrize(("n_changed", "expected"), [(2, {True}), (3, {False})])
def test_tolerates_up_to_two_substitutions_at_any_position(spark, n_changed, expected):
    item = random_words(1, 13)
    texts = [
        " ".join(
            "other" if pos in changed_positions else word
            for pos, word in enumerate(item)
        )
        for changed_positions in combinations(range(13), n_changed)
    ]
    flagged_df = flag_contamination(
        documents(spark, texts), table(spark, [(0, " ".join(item))], ITEMS_SCHEMA)
    )
    assert {row.contaminated for row in flagged_df.collect()} == expected


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("111111",))


def test_job_flags_quoted_items_without_shuffle(spark, data_dir):
    items = [
        " ".join(row.text.split())
        for row in read_table(spark, data_dir, "benchmark").collect()
    ]
    texts = [
        " ".join(row["text"].split())
        for row in by_id(read_table(spark, data_dir, "documents"))
    ]
    overlaps_df = benchmark_overlaps(spark, data_dir)
    assert [row["contaminated"] for row in by_id(overlaps_df)] == [
        any(item in text for item in items) for text in texts
    ]
    assert "Exchange" not in get_physical_plan(overlaps_df)


def test_candidate_excerpts_contain_only_words_around_seed_matches(spark):
    item = random_words(1, 13)
    clean_words = random_words(2, 5_000)
    contaminated_words = [*clean_words[:1_000], *item, *clean_words[1_000:2_000], *item]
    corpus = documents(
        spark,
        [" ".join(contaminated_words), " ".join(item), " ".join(clean_words), None],
    )
    items_df = table(spark, [(" ".join(item).encode(),)], "text binary")
    actual = sorted(
        extract_candidate_excerpts(
            corpus, items_df, OverlapRule(), filter_bytes=1 << 10
        ).collect()
    )
    expected = [
        (0, 988, contaminated_words[988:1_019]),
        (0, 2_001, contaminated_words[2_001:]),
        (1, 0, item),
    ]
    assert actual == [
        (*location, hash_words([" ".join(words).encode()]).hashes.tobytes())
        for *location, words in expected
    ]


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 200], ids=["one block", "several blocks"]
)
def test_handles_edge_cases(spark, block_bytes):
    flag = partial(flag_contamination, block_bytes=block_bytes)
    item = " ".join(f"é{word}" for word in random_words(2, 20))
    cjk_item = "".join(map(chr, range(0x4E00, 0x4E14)))
    items = [
        (7, item),
        (3, item),
        (None, "again " * 15),
        (4, None),
        (5, ""),
        (6, cjk_item),
    ]
    benchmark = with_conflicting_columns(table(spark, items, ITEMS_SCHEMA), "doc_id")
    reformatted_text = "filler " * 300_000 + item.upper().replace(" ", ",\n")
    rows = [
        (0, None),
        (1, ""),
        (2, reformatted_text),
        (2, reformatted_text),
        (3, "again " * 9_000),
        (4, f"文{cjk_item}"),
        (None, "fine"),
    ]
    corpus = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "contaminated", "item_id"
    )

    actual = [
        (row["item_id"], row["n_shared_words"])
        for row in by_id(flag(corpus, benchmark))
    ]
    assert actual == [
        (None, 0),
        (None, 0),
        (3, 20),
        (3, 20),
        (None, 9_000),
        (6, 20),
        (None, 0),
    ]
    assert by_id(decontaminate(corpus, benchmark)) == by_id(
        corpus.filter("coalesce(doc_id, 0) < 2")
    )
    assert decontaminate(corpus, benchmark.limit(0)).count() == len(rows)
    assert flag(corpus.limit(0), benchmark).collect() == []
    assert flag(corpus.filter("doc_id = 0"), benchmark).first().contaminated is False
