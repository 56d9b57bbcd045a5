"""Tests for the corpus pipeline, checking each stage's output on injected test documents and edge cases."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from farepick.llm.__main__ import JOBS, main
from farepick.llm.joins import lookup_join
from farepick.llm.queries import read_table, text_languages
from farepick.llm.token_files import TokenFileReader
from farepick.session import run_concurrently
from farepick.sources.workspace import materialize
from tests.llm.corpora import (
    by_id,
    documents,
    random_words,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_stage_results(spark, docs_df, data_dir: str) -> list[list[dict]]:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs_df := materialize(stage(spark, docs_df, data_dir)))
    assert len({tuple(df.dtypes) for df in results[:-1]}) == 1
    return [by_id(df) for df in results]


@pytest.fixture(scope="module")
def planted(spark, tiny_dir):
    """Return the sample corpus plus test documents with negative or null IDs.

    The English test documents reuse the sample's words in reverse order.
    """
    corpus = read_table(spark, tiny_dir, "documents")
    words = " ".join(
        row["text"] for row in by_id(corpus.filter("lang = 'en'"))
    ).split()[::-1]
    item = by_id(read_table(spark, tiny_dir, "benchmark"), "item_id")[0]["text"]
    texts = {
        -1: None,
        -2: "",
        -3: "1234 %%% 5678",
        -4: "текст на совсем другом языке",
        -5: " ".join(words[2_000:22_000]) + " the",
        -6: " ".join(words[2_000:22_000]),
        -7: " ".join([*words[:300], item.upper()]),
        -8: " ".join(words[300:600]),
        None: " ".join(words[600:900]),
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    cases_df = table(spark, [*rows, *rows[-2:]], SCHEMA)
    return with_conflicting_columns(
        corpus.union(cases_df),
        "language",
        "confidence",
        "contaminated",
        "fingerprint",
        "size",
        "start",
    )


def test_each_stage_drops_only_expected_documents(spark, tiny_dir, planted):
    results = collect_stage_results(spark, planted, tiny_dir)
    language_filtered, deduplicated, decontaminated, mixed, tokenized = (
        Counter(row["doc_id"] for row in rows) for rows in results
    )
    rejected_ids = set(
        Counter(row.doc_id for row in planted.collect()) - language_filtered
    )
    assert {-1, -2, -3, -4} <= rejected_ids and len(rejected_ids) <= 6
    assert {row["lang"] for row in results[0] if row["source"] is None} == {"en"}
    assert [deduplicated[doc_id] for doc_id in (-5, -6, -7, -8, None)] == [
        0,
        1,
        1,
        1,
        1,
    ]
    assert [decontaminated[doc_id] for doc_id in (-6, -7, -8, None)] == [
        1,
        0,
        1,
        1,
    ] and len(decontaminated) > 0.8 * len(language_filtered)
    assert set(mixed) < set(decontaminated) and set(mixed.values()) == {1, 2}
    assert tokenized == mixed
    assert list(results[3][0]) == planted.columns and results[3][0]["language"] == [
        ("x", 1)
    ]


def test_all_stages_handle_empty_input(spark, tiny_dir, planted):
    assert collect_stage_results(spark, planted.limit(0), tiny_dir) == [[]] * 5


def test_run_writes_readable_token_files(spark, tiny_dir):
    index = by_id(corpus_pipeline.run(spark, tiny_dir), "start")
    assert [row["start"] for row in index[1:]] == [
        row["start"] + row["n_tokens"] for row in index[:-1]
    ]
    assert (
        TokenFileReader(spark, index[0]["folder"])
        .documents()
        .filter("element_at(ids, -1) = 0")
        .count()
        == len(index)
        > 0
    )


def test_run_resumes_from_failed_stage(spark, tmp_path, monkeypatch, capsys):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "results")
    stage_calls = []
    item = " ".join(random_words(1, 20))
    documents(spark, ["a clean text", item]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, [(0, item)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )

    def spy_stage(*args):
        stage_calls.append(args)
        return corpus_pipeline.drop_benchmark_leaks(*args)

    def failing_stage(spark, docs_df, _):
        return docs_df.filter("raise_error('stopped') IS NULL")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("leaks", spy_stage), ("copies", failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir)
    corpus_pipeline.STAGES[1] = ("copies", lambda spark, docs_df, _: docs_df.distinct())
    [row] = corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir)[
        "token_output"
    ].collect()
    assert (len(stage_calls), row.doc_id) == (1, 0) and row.folder.startswith(
        output_dir
    )

    documents(spark, ["a later text"]).write.parquet(
        f"{data_dir}/documents.parquet", mode="append"
    )
    corpus_pipeline.main([data_dir, output_dir])
    assert len(stage_calls) == 2 and capsys.readouterr().out.endswith(
        "token_output: 2 rows\n"
    )


@pytest.mark.parametrize("n_rows", [0, 2], ids=["empty", "all null"])
def test_all_jobs_handle_empty_and_all_null_tables(spark, tmp_path, n_rows):
    schemas = {"documents": SCHEMA, "pages": "page_id long, url string, html string"}
    for name, schema in (schemas | {"benchmark": "item_id long, text string"}).items():
        df = with_conflicting_columns(
            table(spark, [()] * n_rows, schema),
            "score",
            "kept",
            "size",
            "language",
            "spans",
            "rule",
        )
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    counts = run_concurrently(
        spark,
        *(lambda job=job: len(job(spark, str(tmp_path)).collect()) for job in JOBS),
    )
    assert counts == [2 * n_rows if job is text_languages else n_rows for job in JOBS]


def test_cli_writes_job_output(spark, tiny_dir, tmp_path):
    main(["page_articles", tiny_dir, str(tmp_path / "articles")])
    assert (
        spark.read.parquet(str(tmp_path / "articles")).count()
        == read_table(spark, tiny_dir, "pages").count()
    )


def test_lookup_join_spreads_skewed_key_across_partitions(
    spark, no_broadcasts, set_option
):
    set_option("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(0, 6_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, id, NULL) AS key"
    )
    joined_df = lookup_join(
        skewed_df,
        materialize(skewed_df.filter("id != 3").groupBy("key").count()),
        "key",
    )
    assert Counter(row["count"] for row in joined_df.collect()) == {
        4_000: 4_000,
        1: 1_999,
        None: 1,
    }
    assert (
        max(Counter(joined_df.selectExpr("spark_partition_id()").collect()).values())
        < 600
    )
