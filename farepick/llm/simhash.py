"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from farepick.functions.sql import quoted
from farepick.llm.components import connected_components
from farepick.llm.joins import lookup_join
from farepick.llm.pigeonring import find_hamming_edges
from farepick.llm.tasks import apply_text_kernel, packed, unpack_columns
from farepick.sources.workspace import materialize

_SEED = 42
# Keeps per-batch bit counts within uint16 and bounds the number of hashes held in memory for long texts.
_HASH_BATCH_SIZE = 1 << 15


def _iter_shingles(text: bytes, n_words: int) -> Iterator[bytes]:
    words = text.lower().split()
    return map(
        b" ".join,
        zip(*(islice(words, start, None) for start in range(min(n_words, len(words))))),
    )


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return a text's signed 64-bit SimHash. A bit is set if it is set in over half of the shingles' XXH64 hashes."""
    hashes = map(xxh64_digest, _iter_shingles(text, shingle_words), repeat(_SEED))
    bit_counts, n_hashes = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _HASH_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_hashes += len(digests) // 8
    return int.from_bytes(np.packbits(2 * bit_counts > n_hashes).tobytes(), signed=True)


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Replace ``text`` with its ``fingerprint`` and its connected component's ``root``, keeping the other columns."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def hash_texts(texts: list[bytes]) -> list[tuple[int]]:
        return [(compute_simhash(text, shingle_words),) for text in texts]

    hashed = materialize(
        apply_text_kernel(documents, "text", hash_texts, "fingerprint long").drop(
            "text"
        )
    )
    roots = connected_components(
        find_hamming_edges(hashed, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return lookup_join(hashed, roots, "fingerprint").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size``, dropping other columns.

    Words are split on ASCII whitespace, with A-Z lowercased. Documents are linked if their fingerprints differ in at
    most ``max_distance`` bits, and a component's id is its smallest ``doc_id``. Fingerprints are deduplicated before
    the search, so millions of copies of a text add no search cost.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null and blank texts have fingerprint 0 and
    are linked like any other. Texts are never truncated, and a bit that is set in exactly half the hashes is 0.
    Duplicate rows are preserved. Rows with a null id belong to their component, but ``component_id`` is null only if
    all of the component's ids are null. Empty input gives empty output.
    """
    members = materialize(
        _assign_components(
            documents.select("doc_id", "text"), shingle_words, max_distance
        )
    )
    groups = members.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("group_size")
    )
    return lookup_join(members, materialize(groups), "root").drop("root")


def _document_hash() -> Column:
    """Build a row key from ``doc_id`` and the text hash. Rows with the same id and text share a key."""
    return concat_ws(":", "doc_id", xxhash64("text"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicate_groups`` group, with all its columns.

    Exactly one row is kept per group, even with null ids, duplicate ids or fully duplicated rows. The texts are
    shuffled once, by id.
    """
    keyed = documents.select("doc_id", _document_hash().alias("identity"), "text")
    first_key = F.min(struct(col("doc_id").isNull(), "doc_id", "identity"))[
        "identity"
    ].alias("identity")
    keep_keys = materialize(
        _assign_components(keyed, shingle_words, max_distance)
        .groupBy("root")
        .agg(first_key)
        .drop("root")
    )
    tiebreaker = struct(*map(quoted, documents.drop("text").columns)).cast("string")
    df = packed(documents, identity=_document_hash(), details=tiebreaker)
    # Each task deduplicates its rows locally before the shuffle.
    df = df.withColumn(
        "place", row_number().over(Window.partitionBy("identity").orderBy("details"))
    )
    return unpack_columns(df.filter("place = 1").join(keep_keys, "identity", "semi"))
