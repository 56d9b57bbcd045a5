"""Character-trigram language models for computing per-language text likelihoods."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, lower, pmod, xxhash64

from farepick.llm.characters import normalize_code_points
from farepick.llm.tasks import limit_arrow_batch_size, slice_by_bytes, to_utf8_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_ORDER, _BUCKET_BITS = 3, 17
_N_BUCKETS = 1 << _BUCKET_BITS
# Assumed fraction of out-of-language trigrams in a text, e.g. from names, quotations or code.
_NOISE_RATE = 0.005


def hash_trigrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter, and ``len(texts) + 1`` text boundary offsets."""
    code_points, text_starts = normalize_code_points(texts, "LM")
    hashes = (code_points[:-2] * np.uint32(0x9E3779B1) ^ code_points[1:-1]) * np.uint32(
        0x85EBCA6B
    ) ^ code_points[2:]
    letter_indices = np.flatnonzero(code_points[1:-1])
    buckets = (hashes[letter_indices] * np.uint32(0xC2B2AE35)) >> (32 - _BUCKET_BITS)
    return buckets.astype(np.intp), np.append(
        np.searchsorted(letter_indices, text_starts), len(letter_indices)
    )


class LanguageProfiles(NamedTuple):
    """Log-likelihood ratios against random letters, per language and trigram bucket. Uses 0.5 MB per language."""

    languages: tuple[str, ...]
    log_odds: np.ndarray

    def log_likelihoods(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language log-likelihoods, relative to random letters, and its letter count."""
        buckets, offsets = hash_trigrams(texts)
        n_letters = np.diff(offsets)
        nonempty_indices = np.flatnonzero(n_letters)
        sums = np.zeros((len(texts), len(self.languages)))
        for i, log_odds in enumerate(self.log_odds):
            sums[nonempty_indices, i] = np.add.reduceat(
                log_odds.take(buckets), offsets[nonempty_indices], dtype=np.float64
            )
        # Each letter appears in three trigrams but should only be counted once.
        return sums / _ORDER, n_letters


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_N_BUCKETS, np.int64))
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in slice_by_bytes(texts):
                counts[language] += np.bincount(
                    hash_trigrams(texts[chunk].to_pylist())[0], minlength=_N_BUCKETS
                )
    for language, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "cell": language * _N_BUCKETS + nonzero_buckets,
                "n": bucket_counts[nonzero_buckets],
            }
        )


def fit_language_profiles(
    labelled_df: DataFrame,
    label_col: str = "lang",
    rows_per_language: int | None = 5_000,
) -> LanguageProfiles:
    """Fit trigram profiles on labelled texts, skipping rows whose label is null, empty or ``und``.

    Each language is fitted on a hash-based sample of distinct, untruncated texts with an expected size of at most
    ``rows_per_language``, or on all its rows if that is None. Without labelled rows, the result has no languages and
    every text is classified as undetermined.
    """
    limit_arrow_batch_size(labelled_df.sparkSession)
    labelled_df = labelled_df.select(
        lower(label_col).alias("label"), to_utf8_bytes("text").alias("text")
    )
    labelled_df = labelled_df.filter(~col("label").isin("", UNDETERMINED))
    label_counts = dict(
        labelled_df.groupBy("label")
        .count()
        .orderBy("label")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {label_col} holds more than {MAX_LANGUAGES} languages"
        )

    language_index = (
        array_position(lit(list(label_counts)).cast("array<string>"), col("label")) - 1
    )
    sample_df = labelled_df.select(language_index.cast("int").alias("language"), "text")
    if rows_per_language is not None:
        n_rows = get(lit(list(label_counts.values())).cast("array<long>"), "language")
        sample_df = sample_df.filter(
            pmod(xxhash64("text"), n_rows) < rows_per_language
        ).distinct()
    sparse_counts = (
        sample_df.mapInArrow(_count_trigrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )

    counts = np.zeros((len(label_counts), _N_BUCKETS), np.float32)
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return LanguageProfiles(
        tuple(label_counts),
        np.log((1 - _NOISE_RATE) * _N_BUCKETS * frequencies + _NOISE_RATE),
    )
