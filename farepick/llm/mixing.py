"""Mix sources to target weights, interleaved so that any contiguous range of the mix approximates those weights.

Each source's documents are randomly ordered, repeated if the source is too small, and split into blocks of equal word
count. Slot i is assigned to the source whose cumulative weight interval contains the i-th van der Corput point. A
source's n-th slot is then joined to its n-th block. With this low-discrepancy sequence, the deviation from the weights
after n slots is O(log n), versus O(sqrt(n)) for random sampling. Only DataFrame operations are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from farepick.llm.joins import lookup_join, get_shuffle_partitions
from farepick.llm.tasks import packed, unpack_columns
from farepick.operators.ordering import add_running_totals
from farepick.sources.workspace import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE_PATTERN = rf"{_WORD_PATTERN}[\x20\x09-\x0D]*"
_SOURCE_SORT_KEYS = ["source IS NULL", "source"]
_CHUNKS_PER_TASK = 2


def _document_hash() -> Column:
    return xxhash64("doc_id", "text")


def _reverse_bits(number: Column, n_bits: int) -> Column:
    """Reverse the low ``n_bits`` bits of ``number``, giving its van der Corput point scaled by 2 ** ``n_bits``."""
    bits = (
        shiftleft(shiftright(number, i).bitwiseAND(1), n_bits - 1 - i)
        for i in range(n_bits)
    )
    return sum(bits, lit(0).cast("long"))


def _add_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of each group, parallelized by ``chunk``.

    The ``chunk`` column must be non-decreasing along ``order_by``. Chunk totals are computed first, then each chunk's
    running sum is offset by the total of the preceding chunks.
    """
    chunk_window = Window.partitionBy(*keys).orderBy("chunk")
    totals_df = df.groupBy(*keys, "chunk").agg(F.sum(value).alias(output_col))
    offsets_df = totals_df.withColumn(
        output_col, F.sum(output_col).over(chunk_window) - col(output_col)
    )
    row_window = (
        Window.partitionBy(*keys, "chunk")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.join(offsets_df, [*keys, "chunk"]).withColumn(
        output_col, col(output_col) + F.sum(value).over(row_window) - value
    )


class SourceSizes:
    """Word counts for a corpus (``doc_id``, ``source``, ``text``), computed in one pass over its texts.

    ``documents`` holds each row's ``size``, and ``sources`` holds the ``source_size`` of each ``source``.
    """

    def __init__(self, corpus: DataFrame):
        word_count = (
            coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0))
            .cast("long")
            .alias("size")
        )
        row_no = monotonically_increasing_id().alias("row_no")
        self.corpus = corpus
        self.documents = materialize(
            corpus.select(
                "doc_id",
                "source",
                word_count,
                _document_hash().alias("identity"),
                row_no,
            )
        )
        self.sources = materialize(
            self.documents.groupBy("source").agg(F.sum("size").alias("source_size"))
        )

    def weighted_in_turn(self, weights: Sequence[float]) -> DataFrame:
        """Assign each ``source`` a ``weight`` round-robin from ``weights``, ordered by source name with nulls last."""
        indexed_df = add_running_totals(
            self.sources.select("source"), [], _SOURCE_SORT_KEYS, {"place": "1"}
        )
        weight = get(
            lit([float(weight) for weight in weights]),
            (col("place") % len(weights)).cast("int"),
        )
        return indexed_df.select("source", weight.alias("weight"))


def _allocate_targets(
    sources_df: DataFrame, weights_df: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` word count by water-filling: its weight times a common scale, up to its cap."""
    weights_df = materialize(
        weights_df.groupBy("source").agg(
            F.max(col("weight").cast("double")).alias("weight")
        )
    )
    sources_df = lookup_join(sources_df, weights_df, "source").withColumn(
        "weight", expr("greatest(nanvl(weight, 0), 0)")
    )
    sources_df = sources_df.withColumn(
        "cap", when(col("weight") > 0, max_epochs * col("source_size")).otherwise(0)
    )
    # Sources reach their caps in this order. The scale for the remaining sources peaks at the first uncapped source.
    cumulative_df = add_running_totals(
        sources_df,
        keys=[],
        order=["try_divide(cap, weight)", *_SOURCE_SORT_KEYS],
        before={"filled": "cap", "weight_filled": "weight"},
        overall={"all_sizes": "source_size", "all_weights": "weight"},
    )
    candidate_scale = try_divide(
        total_share * col("all_sizes") - col("filled"),
        expr("all_weights - weight_filled"),
    )
    scale = (
        cumulative_df.filter("weight > 0").agg(F.max(candidate_scale)).first()[0] or 0.0
    )
    return sources_df.select(
        "source",
        "source_size",
        least(col("cap"), scale * col("weight")).alias("target"),
    )


class SourceMix:
    """A mix of ``total_share`` times the corpus word count, allocated by ``weights_df`` (``source``, ``weight``).

    Each source is read at most ``max_epochs`` times, and any shortfall is redistributed to the others by weight. A
    source contributes exactly its target, rounded to a whole word, and uses all its documents before repeating any.
    The mix is deterministic for the given rows and ``seed``, regardless of partitioning.

    A null source is treated like any other. Sources with a missing, null or non-positive weight are excluded, and the
    maximum weight is used if a source has several. Null texts and texts without words have size 0 and are never
    sampled. Documents longer than a block span multiple blocks. Duplicate rows and rows with null or duplicate IDs are
    treated as separate documents. Extra columns are only preserved by ``resampled``. An empty corpus produces empty
    results.
    """

    def __init__(
        self,
        sizes: SourceSizes,
        weights_df: DataFrame,
        total_share: float = 1.0,
        max_epochs: int = 1,
        block_words: int = 2_048,
        seed: int = 0,
    ):
        if total_share < 0 or max_epochs < 1 or block_words < 1:
            raise ValueError(
                "The share may not be negative, and epochs and block size must be positive"
            )
        self._sizes = sizes
        self._max_epochs = max_epochs
        self._block_words = block_words
        self._seed = seed
        self._spark = sizes.corpus.sparkSession
        self._n_chunks = _CHUNKS_PER_TASK * get_shuffle_partitions(self._spark)

        sources_df = _allocate_targets(
            sizes.sources, weights_df, total_share, max_epochs
        )
        sources_df = sources_df.withColumn("quota", F.round("target").cast("long"))
        sources_df = sources_df.withColumn(
            "n_blocks", expr(f"(quota + {block_words - 1}) div {block_words}")
        )
        self.sources = materialize(
            add_running_totals(
                sources_df, [], _SOURCE_SORT_KEYS, {"first_block": "n_blocks"}
            )
        )

    def schedule(self) -> DataFrame:
        """Return the mix as one row per document segment, to be read in ``slot`` and ``offset`` order.

        A segment is ``n_words`` words of a document starting at ``first_word``, in a given ``epoch`` of its source.
        Every slot holds ``block_words`` words, except the last of each source. Slot numbers are not contiguous.
        """
        return self._schedule().drop("row_no", "draw")

    def texts(self) -> DataFrame:
        """Return the ``schedule`` with each segment's ``text``, preserving the whitespace after each word.

        Segments are grouped by document before the join, so each document is shuffled and tokenized only once.
        """
        segment_cols = [
            "slot",
            "offset",
            "source",
            "doc_id",
            "epoch",
            "first_word",
            "n_words",
        ]
        segments_df = (
            self._schedule()
            .groupBy("row_no")
            .agg(collect_list(struct(*segment_cols)).alias("pieces"))
        )
        join_keys_df = self._sizes.documents.select(
            "row_no", concat_ws(":", "doc_id", "identity").alias("name")
        )
        texts_df = self._sizes.corpus.select(
            concat_ws(":", "doc_id", _document_hash()).alias("name"), "text"
        )
        documents_df = lookup_join(
            materialize(segments_df.join(join_keys_df, "row_no")),
            materialize(texts_df.distinct()),
            "name",
        )

        def add_text(segment: Column) -> Column:
            words = F.slice(
                "words",
                (segment["first_word"] + 1).cast("int"),
                segment["n_words"].cast("int"),
            )
            return segment.withField("text", array_join(words, ""))

        # The explode prevents the optimizer from inlining the tokenization into the per-segment transform.
        words = explode(
            array(regexp_extract_all("text", lit(_WORD_AND_SPACE_PATTERN), 0))
        ).alias("words")
        return documents_df.select("pieces", words).select(
            inline(transform("pieces", add_text))
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and total words ``taken`` per document."""
        usage_df = (
            self._schedule().groupBy("row_no").agg(F.sum("n_words").alias("taken"))
        )
        documents_df = lookup_join(self._sizes.documents, self.sources, "source").join(
            usage_df, "row_no", "left"
        )
        return documents_df.selectExpr(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        )

    def resampled(self) -> DataFrame:
        """Return full corpus rows, repeated once for each epoch in which the mix uses any of their words.

        In each epoch, the schedule selects all documents up to a ``draw`` threshold, so the texts can be filtered
        without a shuffle. Rows with the same ID and text have the same draw and are kept or dropped together.
        """
        max_draws = [
            F.max(when(col("epoch") == epoch, col("draw")))
            for epoch in range(self._max_epochs)
        ]
        thresholds_df = materialize(
            self._schedule().groupBy("source").agg(array(*max_draws).alias("limits"))
        )
        nonempty_df = self._sizes.corpus.filter(col("text").rlike(_WORD_PATTERN))
        packed_df = packed(nonempty_df, source=col("source"), identity=_document_hash())
        epochs_df = lookup_join(packed_df, thresholds_df, "source").select(
            "*", posexplode("limits").alias("epoch", "limit")
        )
        return unpack_columns(epochs_df.filter(self._draw() <= col("limit")))

    def _draw(self) -> Column:
        """Return a document's deterministic pseudo-random sort key within an epoch, in [0, 1)."""
        return shiftrightunsigned(
            xxhash64(lit(self._seed), "epoch", "identity"), 11
        ) / float(1 << 53)

    def _schedule(self) -> DataFrame:
        segments_df = self._slots().join(self._blocks(), ["first_block", "block"])
        return segments_df.select(
            "slot",
            "offset",
            "source",
            "doc_id",
            "epoch",
            "first_word",
            "n_words",
            "row_no",
            "draw",
        )

    def _slots(self) -> DataFrame:
        """Return each ``slot`` with its source's ``first_block`` and its rank within that source as ``block``.

        The first 2 ** k points, scaled by 2 ** k, are a permutation of ``range(2 ** k)``. Dropping the points beyond
        the last block therefore gives every source exactly as many slots as it has blocks.
        """
        sources_df = self.sources.filter("n_blocks > 0")
        sources_df = sources_df.selectExpr(
            "first_block", "first_block + n_blocks - 1 AS last_block"
        )
        n_sources, last_block = sources_df.selectExpr(
            "count(*)", "coalesce(max(last_block), 0)"
        ).first()
        n_bits = last_block.bit_length()
        # Bin the cumulative weights to turn the range join between points and sources into an equi-join.
        bin_size = math.ceil((last_block + 1) / max(n_sources, self._n_chunks))
        bins_df = sources_df.selectExpr(
            "*",
            f"explode(sequence(first_block div {bin_size}, last_block div {bin_size})) AS cell",
        )
        slots_df = (
            self._spark.range(1 << n_bits)
            .toDF("slot")
            .withColumn("point", _reverse_bits(col("slot"), n_bits))
        )
        slots_per_chunk = math.ceil((1 << n_bits) / self._n_chunks)
        slots_df = slots_df.selectExpr(
            "*", f"point div {bin_size} AS cell", f"slot div {slots_per_chunk} AS chunk"
        )
        slots_df = slots_df.join(bins_df, "cell").filter(
            "point BETWEEN first_block AND last_block"
        )
        return _add_exclusive_prefix_sum(
            slots_df, ["first_block"], ["slot"], lit(1), "block"
        ).select("slot", "first_block", "block")

    def _blocks(self) -> DataFrame:
        """Split each source's randomly ordered, repeated documents into segments per ``block``, up to its quota."""
        documents_df = lookup_join(
            self._sizes.documents.filter("size > 0"), self.sources, "source"
        ).filter("quota > 0")
        epochs_df = documents_df.selectExpr(
            "*", "explode(sequence(0, int((quota - 1) div source_size))) AS epoch"
        )
        epochs_df = epochs_df.withColumn("draw", self._draw()).withColumn(
            "chunk", floor(col("draw") * self._n_chunks)
        )
        epochs_df = _add_exclusive_prefix_sum(
            epochs_df,
            ["first_block", "epoch"],
            ["draw", "doc_id", "row_no"],
            col("size"),
            "before",
        )
        epochs_df = epochs_df.selectExpr(
            "*", "epoch * source_size + before AS start"
        ).filter("start < quota")
        epochs_df = epochs_df.selectExpr("*", "least(start + size, quota) AS stop")

        block_size = self._block_words
        segments_df = epochs_df.selectExpr(
            "*",
            f"explode(sequence(start div {block_size}, (stop - 1) div {block_size})) AS block",
        )
        segments_df = segments_df.selectExpr(
            "*", f"greatest(start, block * {block_size}) AS begin"
        )
        return segments_df.selectExpr(
            "*",
            f"begin % {block_size} AS offset",
            "begin - start AS first_word",
            f"least(stop, (block + 1) * {block_size}) - begin AS n_words",
        )
