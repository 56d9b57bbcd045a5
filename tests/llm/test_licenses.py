"""Tests for license scanning, using a brute-force phrase search and Python's boolean evaluation as references."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farepick.llm.license_expressions import (
    RESTRICTIVENESS,
    evaluate_expression,
    get_license_family,
    tokenize_expression,
    to_postfix,
)
from farepick.llm.licenses import NOTICE_PHRASES, scan_licenses
from farepick.llm.queries import BASE_PHRASES, license_report, read_table
from tests.llm.corpora import (
    by_id,
    documents,
    get_physical_plan,
    table,
    with_conflicting_columns,
)


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_phrase_positions(phrases, text: str | None) -> list[tuple[int, str]]:
    words = tokenize(text)
    tokenized_phrases = [(phrase, phrase.split()) for phrase in phrases]
    return sorted(
        (pos, phrase)
        for pos in range(len(words))
        for phrase, tokens in tokenized_phrases
        if words[pos : pos + len(tokens)] == tokens
    )


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(1)
    parts = [
        "cc",
        "CC",
        "by",
        "By",
        "nc",
        "lesser",
        "General public",
        "LICENSE",
        "all rights",
        "reserved",
        "é",
        "K",
    ]
    separators = [" ", "-", "\n", "_", ",  ", "", " ", "\0"]
    texts = [
        "".join(rng.choice(parts) + rng.choice(separators) for _ in range(60))
        for _ in range(200)
    ]
    for row in by_id(scan_licenses(documents(spark, texts))):
        assert sorted(
            (notice["word"], notice["phrase"]) for notice in row["notices"]
        ) == find_phrase_positions(NOTICE_PHRASES, row["text"])
        assert row["n_words"] == len(tokenize(row["text"]))


def test_report_matches_brute_force(spark, data_dir):
    docs = by_id(read_table(spark, data_dir, "documents"))
    for row, document in zip(by_id(license_report(spark, data_dir)), docs, strict=True):
        matches = find_phrase_positions(BASE_PHRASES, document["text"])
        starts = [pos for pos, _ in matches]
        labels = sorted({NOTICE_PHRASES[phrase] for _, phrase in matches})
        assert (row["first_word"], row["last_word"]) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert (row["n_base"], row["base_labels"]) == (len(matches), ",".join(labels))
        assert set(labels) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_uses_most_restrictive_of_spdx_tags_and_notices(spark):
    cases = {
        "// SPDX-License-Identifier: MIT OR CC-BY-NC-4.0\nAND more": (
            ["cc-by", "cc-by-nc", "mit"],
            0.1,
        ),
        "/* SPDX-License-Identifier: (MIT or ISC) AND GPL-2.0+ */": (
            ["gpl", "isc", "mit"],
            0.6,
        ),
        "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0. Thanks": (
            ["gpl"],
            0.45,
        ),
        "é SPDX-License-Identifier: MIT AND": (["unknown"], 0.9),
        "SPDX-License-Identifier": (["unknown"], 0.9),
        "GNU Lesser General Public License": (["gpl", "lgpl"], 0.5),
        "SPDX-License-Identifier: 0BSD\nTous droits réservés.": (
            ["bsd", "reserved"],
            1.0,
        ),
        "Submit license plates, mit dem Auto": ([], 0.0),
    }
    actual = [
        (row["licenses"], round(row["restriction"], 9))
        for row in by_id(scan_licenses(documents(spark, cases)))
    ]
    assert actual == list(cases.values())


def test_and_binds_tighter_than_or():
    assert (
        to_postfix("A OR B WITH X AND ( C OR D )".split())
        == "A B X WITH C D OR AND OR".split()
    )


@pytest.mark.parametrize(
    "expression",
    ["", "( MIT", "MIT )", "MIT MIT", "OR MIT", "( MIT OR ISC ) WITH X", "( )"],
)
def test_malformed_expressions_are_unknown(expression):
    assert evaluate_expression(expression.split()).families == {"unknown"}


@given(
    st.recursive(
        st.sampled_from(["MIT", "GPL-3.0-only", "CC0-1.0", "MPL-2.0"]),
        lambda inner: st.builds(
            str.format,
            st.sampled_from(["{} AND {}", "{} OR {}", "({} OR {})"]),
            inner,
            inner,
        ),
    )
)
def test_restriction_is_lowest_threshold_satisfying_expression(expression):
    def is_satisfied(max_restriction: float) -> bool:
        def to_python_token(token: str) -> str:
            is_operator = token in ("AND", "OR", "(", ")")
            return (
                token.lower()
                if is_operator
                else str(RESTRICTIVENESS[get_license_family(token)] <= max_restriction)
            )

        return eval(" ".join(map(to_python_token, tokenize_expression(expression))))

    assert evaluate_expression(tokenize_expression(expression)).restriction == min(
        filter(is_satisfied, RESTRICTIVENESS.values())
    )


def test_handles_edge_cases(spark):
    long_text = (
        "word " * 300_000
        + "SPDX-License-Identifier: "
        + "(" * 5_000
        + "MIT"
        + ")" * 5_000
        + "\ncc by"
    )
    docs_df = table(
        spark,
        [(None, None), (1, ""), (2, long_text), (2, long_text)],
        "doc_id long, text string",
    )
    scanned_df = scan_licenses(
        with_conflicting_columns(docs_df, "Notices", "restriction", "a.b")
    )
    actual = [
        (row["doc_id"], row["licenses"], row["restriction"], row["note"])
        for row in by_id(scanned_df)
    ]
    assert actual == [
        (1, [], 0, "kept"),
        *[(2, ["cc-by", "mit"], 0.2, "kept")] * 2,
        (None, [], 0, "kept"),
    ]
    assert scan_licenses(docs_df.limit(0)).collect() == []


def test_filtered_scan_evaluates_udf_once_without_shuffle(spark, tiny_dir):
    plan = get_physical_plan(
        scan_licenses(read_table(spark, tiny_dir, "documents")).filter(
            "restriction < 0.5"
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
