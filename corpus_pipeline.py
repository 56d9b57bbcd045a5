"""Convert raw documents to token files: identify languages, deduplicate, decontaminate, mix sources, and tokenize.

Each stage takes ``(spark, docs_df, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last preserves the columns of ``docs_df``, including extra columns with arbitrary names. Run the pipeline from the
command line with ``python corpus_pipeline.py DATA_DIR FOLDER``.

Edge cases: null and empty texts have no language and are dropped by the first stage. If passed directly to a later
stage, they form a single duplicate group, count as uncontaminated, are excluded from the mix, and encode as just the
end-of-document token. A null ``lang`` or ``source`` is not used as evidence for language identification, and the null
source is mixed like any other. Rows with null or duplicate ids and fully duplicated rows are treated as ordinary
documents; ties are broken by the smallest id, nulls last. Long texts are not truncated. Empty input produces empty
output at every stage.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farepick.llm.decontamination import decontaminate
from farepick.llm.language_id import identify_languages, is_accepted_language
from farepick.llm.language_profiles import fit_language_profiles
from farepick.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    export_tokens,
    read_table,
    build_standard_mix,
)
from farepick.llm.simhash import drop_near_duplicates
from farepick.llm.tasks import packed, unpack_columns
from farepick.session import build_session
from farepick.sources.files import (
    escape_glob,
    list_names,
    get_file_fingerprint,
    write_bytes,
)
from farepick.sources.workspace import ScratchTable


def keep_known_languages(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with an unknown or low-confidence language and set ``lang`` to the detected language.

    The input ``lang`` is only used to label the training sample. Each document is classified from its text and the
    language prior of its source.
    """
    packed_df = packed(docs_df, text=col("text"), source=col("source"))
    identified_df = identify_languages(
        packed_df, fit_language_profiles(docs_df), host=col("source")
    )
    accepted_df = identified_df.filter(is_accepted_language()).withColumnRenamed(
        "language", "lang"
    )
    return unpack_columns(accepted_df, "lang")


def keep_one_of_each_group(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs_df, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table under ``sf_dir``."""
    return decontaminate(docs_df, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its target in the mix."""
    return build_standard_mix(docs_df).resampled()


def write_tokens(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the token files and return their index, including the output ``folder``."""
    return export_tokens(docs_df, folder)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    docs_df = read_table(spark, sf_dir, "documents")
    current_table = None
    for _, stage in STAGES:
        previous_table = current_table
        current_table = ScratchTable(stage(spark, docs_df, sf_dir))
        docs_df = current_table.rows
        if previous_table:
            previous_table.discard()
    return docs_df


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, folder: str
) -> dict[str, DataFrame]:
    """Like ``run``, but save the token files and stage outputs under ``folder`` and return the outputs by stage name.

    An interrupted run resumes at the first incomplete stage, unless ``documents`` or ``benchmark`` has changed. Each
    stage attempt writes to a new directory and is committed by an empty marker file of the same name in ``finished``.
    """
    fingerprints = [
        get_file_fingerprint(spark, f"{sf_dir}/{table}.parquet")
        for table in ("documents", "benchmark")
    ]
    input_hash = uuid.uuid5(uuid.NAMESPACE_URL, f"{sf_dir}#{fingerprints}").hex[:12]
    stages = dict(STAGES) | {
        "token_output": partial(
            write_tokens, folder=f"{folder}/tokens-{uuid.uuid4().hex}"
        )
    }
    docs_df = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in stages.items():
        commit_markers = list_names(
            spark, f"{escape_glob(folder)}/finished/{name}-{input_hash}-*"
        )
        attempt_id = (
            commit_markers[0]
            if commit_markers
            else f"{name}-{input_hash}-{uuid.uuid4().hex}"
        )
        if not commit_markers:
            stage(spark, docs_df, sf_dir).write.parquet(
                f"{folder}/{attempt_id}", compression="zstd"
            )
            write_bytes(spark, f"{folder}/finished/{attempt_id}", b"", replace=False)
        docs_df = results[name] = spark.read.parquet(
            f"{escape_glob(folder)}/{attempt_id}"
        )
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Call ``run_with_checkpoints`` in the active session or a new one and print each stage's row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "folder", help="where results are kept; name it again to go on after a stop"
    )
    args = parser.parse_args(argv)
    for name, df in run_with_checkpoints(
        SparkSession.getActiveSession() or build_session(), args.data_dir, args.folder
    ).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
