"""Lossless round-trip tests for token files, checked against the tokenizers library and a reference rANS decoder."""

from __future__ import annotations

import os
import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farepick.llm import rans, tokenizing
from farepick.llm.queries import TOKENIZER_FILE, read_table, token_index
from farepick.llm.token_files import TokenFileReader, write_token_files
from tests.llm.corpora import by_id, table, with_conflicting_columns

BYTE_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(BYTE_BPE_PATH)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.TextEncoder(Path(BYTE_BPE_PATH).read_text())


EDGE_CASE_STRINGS = [
    "a",
    "Z",
    "é",
    "ß",
    "à",
    "1",
    " ",
    "  ",
    "\n",
    "\r",
    "\x0b",
    "\x1c",
    "\x85",
    " ",
    " ",
    "　",
]
EDGE_CASE_STRINGS += [
    "'",
    "'s",
    "'ll",
    "t",
    ".",
    "|",
    ">",
    "<|endoftext",
    "<|endoftext|>",
    "文",
    "😀",
    "\0",
]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=30).map("".join)
        | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, lengths = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == list(
        map(ids_of, texts)
    )


def test_word_cache_eviction_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MOST_REMEMBERED", 2)
    for text in ("one two three", "three two one two", ""):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Some  WORDS, twice: some words."
    ids, _ = tokenizing.TextEncoder(path.read_text()).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    )


def reference_decode(block: rans.Block, frequencies: np.ndarray) -> list[int]:
    states = np.frombuffer(block.checkpoint, "<u8").tolist()
    words = iter(np.frombuffer(block.words, "<u4").tolist())
    cumulative_freqs, ids = np.cumsum(frequencies), []
    for position in range(block.n_tokens):
        quotient, slot = divmod(states[position % rans.LANES], 2**rans.SCALE_BITS)
        ids.append(int(np.searchsorted(cumulative_freqs, slot, "right")))
        state = (
            int(frequencies[ids[-1]]) * (quotient + 1)
            + slot
            - int(cumulative_freqs[ids[-1]])
        )
        states[position % rans.LANES] = (
            state << 32 | next(words) if state < 2**31 else state
        )
    return ids


@pytest.mark.parametrize("n_ids", [1, 31, 32, 1_024, 1_025, 5_000])
@pytest.mark.parametrize("vocabulary", [1, 3, 70_000])
def test_rans_blocks_decode_in_batch_and_independently(n_ids, vocabulary):
    ids = (np.random.default_rng(n_ids).zipf(1.2, n_ids) % vocabulary).astype(np.uint32)
    frequencies = rans.build_frequency_table(ids)
    blocks = rans.encode(ids, frequencies, 1_024)
    assert rans.decode(blocks, frequencies).tolist() == ids.tolist()
    assert (
        rans.decode(blocks[-1:], frequencies).tolist()
        == ids[1_024 * (len(blocks) - 1) :].tolist()
    )
    assert reference_decode(blocks[0], frequencies) == ids[:1_024].tolist()


def test_rans_compresses_near_entropy_and_detects_corruption():
    ids = (np.random.default_rng(0).zipf(1.3, 200_000) % 5_000).astype(np.uint32)
    frequencies = rans.build_frequency_table(ids)
    counts = np.unique(ids, return_counts=True)[1]
    first, *_ = blocks = rans.encode(ids, frequencies, 1 << 14)
    entropy_bytes = -(counts * np.log2(counts / len(ids))).sum() / 8
    assert (
        sum(len(block.words + block.checkpoint) for block in blocks)
        < 1.03 * entropy_bytes
    )
    # Each of these blocks is corrupted on purpose.
    for corruption in (
        {"words": first.words[::-1]},
        {"words": first.words[:-4]},
        {"checkpoint": b""},
        {"crc32": 0},
    ):
        with pytest.raises(rans.CorruptBlockError):
            rans.decode([first._replace(**corruption)], frequencies)


def test_token_index_matches_reference_tokenizer(spark, data_dir, ids_of):
    rows = by_id(read_table(spark, data_dir, "documents"))
    ids = [np.array([*ids_of(row["text"]), 0], "<u4") for row in rows]
    expected = zip(
        [row["doc_id"] for row in rows], accumulate(map(len, ids), initial=0), ids
    )
    actual = [
        tuple(row.values())
        for row in by_id(token_index(spark, data_dir).drop("folder"))
    ]
    assert actual == [
        (doc_id, start, len(token_ids), zlib.crc32(token_ids))
        for doc_id, start, token_ids in expected
    ]


def test_shards_and_segments_form_contiguous_token_stream(
    spark, tiny_dir, tmp_path, ids_of, set_option
):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    corpus_df = read_table(spark, tiny_dir, "documents")
    write_token_files(
        corpus_df.repartition(5),
        str(tmp_path),
        BYTE_BPE_PATH,
        50_256,
        segment_bytes=20_000,
        block_tokens=512,
    )
    shards = [pq.read_table(path) for path in sorted(tmp_path.glob("segments/part-*"))]
    written_doc_ids = [
        doc_id
        for shard in shards
        for segment in shard["doc_ids"].to_pylist()
        for doc_id in segment
    ]
    assert len(shards) > 4 and written_doc_ids == [
        row["doc_id"] for row in by_id(corpus_df)
    ]

    reader = TokenFileReader(spark, str(tmp_path))
    stream = list(
        chain.from_iterable([*ids_of(row["text"]), 50_256] for row in by_id(corpus_df))
    )
    assert all(
        row.ids == stream[row.start : row.start + row.n_tokens]
        for row in reader.documents().collect()
    )
    for start, stop in [
        (0, 1),
        (511, 513),
        (9_000, 70_000),
        (5, 5),
        (len(stream) - 3, len(stream) + 9),
    ]:
        chunks = sorted(reader.tokens(start, stop).collect())
        assert (
            list(chain.from_iterable(chunk.ids for chunk in chunks))
            == stream[start:stop]
        )


def test_sorts_token_stream_by_custom_columns(spark, tmp_path):
    corpus_df = table(
        spark,
        [(1, "d", None), (2, "c", 7), (4, "b", 5), (3, "a", 5)],
        "doc_id long, text string, task int",
    )
    write_token_files(corpus_df, str(tmp_path), BYTE_BPE_PATH, order=["task"])
    assert [
        row["doc_id"]
        for row in by_id(TokenFileReader(spark, str(tmp_path)).documents(), "start")
    ] == [3, 4, 2, 1]


def test_duplicate_rows_do_not_skew_shards(spark, tmp_path, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_token_files(
        spark.range(0, 800, 1, 8).selectExpr("id div 800 AS doc_id", "'a' text"),
        str(tmp_path),
        BYTE_BPE_PATH,
    )
    assert max(pq.read_table(tmp_path / "segments")["n_tokens"].to_pylist()) <= 400
    assert sorted(
        row.start for row in TokenFileReader(spark, str(tmp_path)).documents().collect()
    ) == [*range(0, 1_600, 2)]


def test_token_files_handle_edge_cases(spark, tmp_path, ids_of):
    rows = [
        (-5, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, "many words " * 100_000 + "x" * 9_000),
        (None, "last"),
    ]
    corpus_df = with_conflicting_columns(
        table(spark, rows[::-1], "doc_id long, text string"), "start", "shard", "ids"
    )
    write_token_files(
        corpus_df, str(tmp_path / "some"), BYTE_BPE_PATH, segment_bytes=1_000
    )
    actual = by_id(TokenFileReader(spark, str(tmp_path / "some")).documents(), "start")
    assert [(row["doc_id"], row["ids"]) for row in actual] == [
        (doc_id, [*ids_of(text), 0]) for doc_id, text in rows
    ]

    write_token_files(
        spark.sql("SELECT 'a' AS doc_id, string(X'61FF') AS text"),
        str(tmp_path / "bad"),
        BYTE_BPE_PATH,
    )
    assert TokenFileReader(spark, str(tmp_path / "bad")).documents().first().ids == [
        *ids_of("a�"),
        0,
    ]
    write_token_files(corpus_df.limit(0), str(tmp_path / "none"), BYTE_BPE_PATH)
    assert TokenFileReader(spark, str(tmp_path / "none")).documents().collect() == []
