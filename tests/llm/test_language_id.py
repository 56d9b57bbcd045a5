"""Tests for language identification: held-out accuracy and the contribution of each signal."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from farepick.llm.language_id import (
    identify_languages,
    identify_page_languages,
    is_accepted_language,
    extract_declared_language,
)
from farepick.llm.language_profiles import fit_language_profiles
from farepick.llm.queries import read_table, text_languages
from tests.llm.corpora import by_id, documents, table, with_conflicting_columns

# Two synthetic languages. EITHER is equally frequent in both, so it cannot distinguish them.
GERMAN = "zug zog zag " * 20
FRENCH = "bel bal bol " * 20
EITHER = "mimi"
DOCS_SCHEMA = "doc_id long, text string, host string, declared string"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        ("de", GERMAN + EITHER),
        ("FR", FRENCH + EITHER),
        (None, "xxx"),
        ("und", "xxx"),
        ("de", None),
    ]
    return fit_language_profiles(table(spark, rows, "lang string, text string"))


def run_language_id(spark, profiles, rows):
    docs_df = table(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], DOCS_SCHEMA
    )
    return by_id(identify_languages(docs_df, profiles, col("host"), col("declared")))


def test_identifies_held_out_documents_from_text_alone(spark, data_dir):
    labelled_df = read_table(spark, data_dir, "documents")
    profiles = fit_language_profiles(
        labelled_df.filter("hash(text) % 2 = 0"), rows_per_language=50
    )
    predictions_df = identify_languages(
        labelled_df.filter("hash(text) % 2 != 0"), profiles
    )
    assert predictions_df.selectExpr("avg(int(language = lang))").first()[0] > 0.98


def test_job_predictions_match_document_labels_and_unseen_url_paths(spark, data_dir):
    actual = text_languages(spark, data_dir).collect()
    expected = {
        (row.doc_id, None): row.lang
        for row in read_table(spark, data_dir, "documents").collect()
    }
    expected |= {
        (None, row.page_id): row.url.split("/")[3]
        for row in read_table(spark, data_dir, "pages").collect()
    }
    assert len(actual) == len(expected)
    for rows in ([row for row in actual if row.doc_id is None], actual):
        assert (
            np.mean(
                [row.accepted and row.language == expected[row[:2]] for row in rows]
            )
            > 0.98
        )


@pytest.mark.parametrize("limit", [10 << 20, -1], ids=["broadcast", "shuffled"])
def test_each_signal_resolves_ambiguous_text(spark, profiles, set_option, limit):
    set_option("spark.sql.autoBroadcastJoinThreshold", limit)
    cases = {
        (EITHER, None, "fr-CA"): "fr",
        (EITHER, None, "DE"): "de",
        (EITHER, "new.fr", None): "fr",
        (EITHER, "new.at", "tlh"): "de",
        (EITHER, "www.one.co.uk", None): "fr",
        (EITHER, "new.one.co.uk", None): "fr",
        (EITHER, "new.two.co.uk", None): "de",
        (EITHER, "odd.two.co.uk", None): "fr",
        (GERMAN, "www.one.co.uk", "fr"): "de",
    }
    site_rows = [(FRENCH, "www.one.co.uk", "fr")] * 40 + [
        (GERMAN, "www.two.co.uk", "de")
    ] * 60
    actual = run_language_id(
        spark, profiles, [*cases, *site_rows, *[(FRENCH, "odd.two.co.uk", None)] * 20]
    )
    assert [row["language"] for row in actual[: len(cases)]] == list(cases.values())
    # Confidence is lowest for the unseen host in the domain with 60 German and 20 French documents.
    assert min(row["confidence"] for row in actual) == pytest.approx(60 / 80, abs=0.02)


def test_posterior_follows_bayes_rule(spark, profiles):
    rows = [
        (EITHER, "a.x.com", "de"),
        (FRENCH, "a.x.com", "fr"),
        (GERMAN, "b.x.com", "fr"),
        (FRENCH, "y.com", None),
    ]
    log_likelihoods = np.pad(
        profiles.log_likelihoods([text.encode() for text, *_ in rows])[0],
        ((0, 0), (1, 0)),
    )
    text_probs = np.exp(
        log_likelihoods - np.logaddexp.reduce(log_likelihoods, axis=1, keepdims=True)
    )
    prior = text_probs.sum(axis=0) + 1
    for counts in (text_probs[2], text_probs[1]):
        prior = counts + 5 * prior / prior.sum()
    reliability = (text_probs[0, 1] + text_probs[1, 2] + text_probs[2, 2] + 5 * 0.9) / (
        3 + 5
    )
    weights = (
        text_probs[0] * prior * (np.array([0, reliability, 0]) + (1 - reliability) / 3)
    )
    assert run_language_id(spark, profiles, rows)[0]["confidence"] == pytest.approx(
        weights.max() / weights.sum()
    )


def test_extracts_declared_language_from_html(spark):
    cases = {
        '<!doctype html><HTML class="a"\nLANG = "pt-BR">': "pt",
        "<html xml:lang=de>": "de",
        "<html><meta content='fr, en' http-equiv='Content-Language'>": "fr",
        "<html data-lang=en><p lang=es>": None,
        None: None,
    }
    declared_df = documents(spark, cases).select(
        "doc_id", extract_declared_language(col("text")).alias("declared")
    )
    assert [row["declared"] for row in by_id(declared_df)] == list(cases.values())


def test_handles_edge_cases(spark, profiles):
    texts = [
        None,
        "",
        "12 + 34 = 😀",
        "совсем другой язык",
        GERMAN + FRENCH * 5_000,
        GERMAN.upper(),
        GERMAN.upper(),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "language", "host", "counts", "by_text", "_own_text"
    )
    actual = by_id(
        identify_languages(docs_df, profiles).withColumn(
            "accepted", is_accepted_language(["de"])
        )
    )
    assert [row["language"] for row in actual] == [
        "und",
        "und",
        "und",
        "und",
        "fr",
        "de",
        "de",
    ]
    assert [round(row["confidence"], 3) for row in actual] == [0, 0, 0, 1, 1, 1, 1]
    assert [row["accepted"] for row in actual] == [False] * 5 + [True] * 2 and actual[
        0
    ]["host"] == [("x", 1)]

    assert (
        identify_languages(documents(spark, [EITHER]), profiles).first().language
        == "de"
    )
    assert identify_languages(docs_df.limit(0), profiles).collect() == []
    empty_profiles = fit_language_profiles(
        docs_df.selectExpr("text", "string(NULL) AS lang")
    )
    assert {
        row.language for row in identify_languages(docs_df, empty_profiles).collect()
    } == {"und"}
    pages_df = table(spark, [(None, None)], "url string, html string")
    assert identify_page_languages(pages_df, profiles).first().language == "und"
